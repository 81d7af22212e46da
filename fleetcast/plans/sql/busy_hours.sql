WITH readings AS (SELECT * FROM {recent_readings} WHERE metric IN ('cpu', 'memory')),
hours AS (
    SELECT provider, host_id, metric, hour(ts)::INT AS hour_of_day, avg(seasonal) AS effect
    FROM {components_of_readings}
    WHERE period = 'day' AND n >= 1152 AND t < 288
    GROUP BY 1, 2, 3, 4
),
extremes AS (SELECT provider, host_id, metric, max(effect) AS highest, min(effect) AS lowest FROM hours GROUP BY ALL)
SELECT hours.*,
       hour_of_day = min(hour_of_day) FILTER (effect >= highest - 1e-6) OVER w AS is_busiest,
       hour_of_day = min(hour_of_day) FILTER (effect <= lowest + 1e-6) OVER w AS is_quietest
FROM hours JOIN extremes USING (provider, host_id, metric)
WINDOW w AS (PARTITION BY provider, host_id, metric)
