-- The first-order forecast of the relation "series", iterated step by step. Without a fit, c and phi are null.
WITH RECURSIVE pairs AS (
    SELECT *, lag(value) OVER (PARTITION BY provider, host_id, metric ORDER BY ts) AS previous FROM series
),
lines AS (
    SELECT provider, host_id, metric, regr_intercept(value, previous) AS c, regr_slope(value, previous) AS phi
    FROM pairs
    GROUP BY 1, 2, 3
    HAVING count(*) >= 48 AND max(previous) - min(previous) >= 1e-6 AND abs(phi) <= 1.01
),
steps AS (
    SELECT provider, host_id, metric, c, phi, avg((value - c - phi * previous) ^ 2) AS mse,
           0 AS step, max(ts) AS ts, arg_max(value, ts) AS y, 0::DOUBLE AS variance
    FROM pairs LEFT JOIN lines USING (provider, host_id, metric)
    GROUP BY 1, 2, 3, 4, 5
    UNION ALL
    SELECT provider, host_id, metric, c, phi, mse,
           step + 1, ts + INTERVAL 5 MINUTE, coalesce(c + phi * y, y), mse + phi * phi * variance
    FROM steps
    WHERE step < 288
)
SELECT provider, host_id, metric, ts AS timestamp, y AS predict_value,
       y - 1.2816 * sqrt(variance) AS predict_min, y + 1.2816 * sqrt(variance) AS predict_max,
       if(phi IS NULL, 'Naive', 'Autoreg') AS model, c, phi
FROM steps
WHERE step > 0
