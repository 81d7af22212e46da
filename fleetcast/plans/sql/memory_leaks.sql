WITH falls AS (
    SELECT *, lag(value) OVER (w ORDER BY ts) - value AS fall, max(ts) OVER w AS newest,
           epoch(ts - newest) / 3600 AS hour
    FROM {resample_series}
    WHERE metric = 'memory'
    WINDOW w AS (PARTITION BY provider, host_id)
),
stretches AS (
    SELECT *, max(ts) FILTER (fall > 5 + 1e-6) OVER (PARTITION BY provider, host_id ORDER BY ts) AS restart FROM falls
),
ramps AS (
    SELECT *, count(*) OVER later AS n, avg(hour) OVER later - hour AS mean_ramp,
           n * (covar_pop(value, hour) OVER later + mean_ramp * (avg(value) OVER later - avg(value) OVER w))
               / nullif(sqrt(n * var_pop(hour) OVER later + n * mean_ramp ** 2 * (1 - n / count(*) OVER w)), 0) AS score
    FROM stretches
    WINDOW w AS (PARTITION BY provider, host_id, restart), later AS (w ORDER BY ts DESC)
),
climbs AS (
    SELECT * FROM ramps
    QUALIFY ts >= first(ts) OVER (PARTITION BY provider, host_id, restart ORDER BY round(score, 6) DESC NULLS LAST, ts)
)
SELECT provider, host_id, min(ts) AS start_ts, max(ts) AS last_ts, arg_max(value, ts) AS last_value,
       regr_slope(value, hour) AS growth_per_hour, max(ts) = max(newest) AS is_ongoing,
       if(is_ongoing, greatest(0, (100 - last_value) / growth_per_hour), NULL) AS hours_to_full
FROM climbs
GROUP BY provider, host_id, restart
HAVING count(*) >= 12 AND regr_r2(value, hour) >= 0.9 AND last_ts - start_ts >= INTERVAL 6 HOUR
   AND growth_per_hour * (max(hour) - min(hour)) >= 5
