WITH readings AS (SELECT * FROM {recent_readings} WHERE metric IN ('cpu', 'memory', 'filesystem')),
growth AS (
    SELECT provider, metric, host_id, 288 * regr_slope(trend, t) AS growth_per_day, arg_max(trend, t) AS last_trend
    FROM {components_of_readings}
    WHERE period = 'day' AND n >= 1440 AND trend IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT provider, metric, (row_number() OVER w)::INT AS place, host_id, growth_per_day, last_trend
FROM growth
WINDOW w AS (PARTITION BY provider, metric ORDER BY round(growth_per_day, 6) DESC, host_id)
QUALIFY place <= 10
