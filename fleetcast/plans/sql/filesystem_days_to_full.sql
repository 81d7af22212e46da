WITH readings AS (SELECT * FROM {all_readings} WHERE metric = 'filesystem')
SELECT host_id, max(ts) AS last_ts,
       regr_intercept(value, t) + regr_slope(value, t) * max(t) AS level_pct,
       288 * regr_slope(value, t) AS growth_per_day,
       if(growth_per_day < 0.001, NULL, greatest(0, (100 - level_pct) / growth_per_day)) AS days_to_full
FROM {series_of_readings}
WHERE n >= 288
GROUP BY host_id
