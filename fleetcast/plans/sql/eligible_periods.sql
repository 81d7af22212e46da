WITH readings AS {recent_readings},
lengths AS (
    SELECT provider, host_id, metric, unnest(['day', 'week']) AS period, unnest([288, 2016]) AS period_steps,
           count(*) AS points, count(*) FILTER (NOT is_filled) AS observed_points
    FROM {series_of_readings}
    GROUP BY 1, 2, 3
)
SELECT *, points // period_steps AS cycles, 3 * period_steps + 1 AS smoother_len
FROM lengths
WHERE points >= 3 * period_steps
