-- The classical decomposition of the relation "readings", by day and by week; p is the period's length.
WITH points AS (
    SELECT *, unnest(['day', 'week']) AS period, unnest([288, 2016]) AS p FROM {series_of_readings}
),
trends AS (
    SELECT *,
           CASE WHEN count(*) OVER w = 3 * p + 1
                THEN (fsum(value) OVER w - (first_value(value) OVER w + last_value(value) OVER w) / 2) / (3 * p)
           END AS trend
    FROM points
    WHERE n >= 3 * p
    WINDOW w AS (
        PARTITION BY provider, host_id, metric, period ORDER BY t
        ROWS BETWEEN 3 * p // 2 PRECEDING AND 3 * p // 2 FOLLOWING
    )
),
seasons AS (
    SELECT provider, host_id, metric, period, t % p AS phase,
           avg(value - trend) - avg(avg(value - trend)) OVER (PARTITION BY provider, host_id, metric, period)
               AS seasonal
    FROM trends
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, value - trend - seasonal AS resid
FROM (SELECT *, t % p AS phase FROM trends) JOIN seasons USING (provider, host_id, metric, period, phase)
