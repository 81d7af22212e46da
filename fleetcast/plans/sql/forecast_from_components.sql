WITH readings AS (SELECT * FROM {recent_readings} WHERE metric IN ('cpu', 'memory'))
SELECT provider, host_id, metric, ts + INTERVAL 1 DAY AS timestamp,
       regr_intercept(value - seasonal, t) OVER w + (t + 288) * regr_slope(value - seasonal, t) OVER w AS level,
       seasonal, level + seasonal AS predict_value
FROM {components_of_readings}
WHERE period = 'day' AND n >= 1152
WINDOW w AS (PARTITION BY provider, host_id, metric)
QUALIFY t >= n - 288
