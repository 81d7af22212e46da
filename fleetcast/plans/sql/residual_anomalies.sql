WITH readings AS {recent_readings}
SELECT provider, host_id, metric, ts, value, trend + seasonal AS expected, resid,
       (resid - avg(resid) OVER w) / stddev_pop(resid) OVER w AS score
FROM {components_of_readings}
WHERE period = 'day' AND n >= 1440
WINDOW w AS (PARTITION BY provider, host_id, metric)
QUALIFY stddev_pop(resid) OVER w >= 1e-6 AND abs(score) > 3
