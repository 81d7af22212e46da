WITH models AS (
    WITH readings AS (SELECT * FROM {all_readings} WHERE ts <= TIMESTAMP '2024-04-29 17:00:00'),
    series AS {series_of_readings}
    SELECT DISTINCT provider, host_id, metric, c, phi FROM {first_order_of_series}
),
ahead AS (
    SELECT provider, host_id, metric, max(ts) AS last_ts, arg_max(value, ts) AS y, unnest(range(1, 289)) AS step
    FROM {resample_series}
    WHERE metric IN ('cpu', 'memory')
    GROUP BY 1, 2, 3
)
SELECT provider, host_id, metric, last_ts + to_minutes(5 * step) AS timestamp,
       coalesce(phi ^ step * y + c * sum(phi ^ (step - 1)) OVER w, y) AS predict_value,
       if(phi IS NULL, 'Naive', 'Autoreg') AS model, c, phi
FROM ahead LEFT JOIN models USING (provider, host_id, metric)
WINDOW w AS (PARTITION BY provider, host_id, metric ORDER BY step)
