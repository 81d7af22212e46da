WITH readings AS {all_readings},
series AS {series_of_readings}
SELECT provider, host_id, metric, ts + INTERVAL 1 DAY AS timestamp, value AS predict_value, 'Last day' AS model
FROM series
WHERE n >= 288 AND t >= n - 288
UNION ALL
SELECT provider, host_id, metric, ts + to_minutes(5 * unnest(range(1, 289))), value, 'Naive'
FROM series
WHERE n < 288 AND t = n - 1
