WITH readings AS {all_readings},
actuals AS {series_of_readings},
series AS (SELECT * FROM actuals WHERE t < n - 288)
SELECT provider, host_id, metric,
       (count(*) FILTER (value < predict_min - 1e-6))::INT AS points_below,
       (count(*) FILTER (value > predict_max + 1e-6))::INT AS points_above,
       1 - (points_below + points_above) / 288 AS coverage,
       avg(predict_max - predict_min) AS mean_width
FROM (SELECT *, timestamp AS ts FROM {first_order_of_series}) JOIN actuals USING (provider, host_id, metric, ts)
WHERE model = 'Autoreg'
GROUP BY 1, 2, 3
