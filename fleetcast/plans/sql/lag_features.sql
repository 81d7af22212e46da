SELECT provider, host_id, resource, seq, value AS target,
       lag(value, 1) OVER w AS lag_1, lag(value, 288) OVER w AS lag_288, lag(value, 2016) OVER w AS lag_2016,
       avg(value) OVER lags AS lag_mean, min(value) OVER lags AS lag_min, max(value) OVER lags AS lag_max
FROM {holdout_split}
WHERE split_name = 'train'
WINDOW w AS (PARTITION BY provider, host_id, resource ORDER BY seq),
       lags AS (PARTITION BY provider, host_id, resource ORDER BY seq ROWS BETWEEN 2016 PRECEDING AND 1 PRECEDING)
QUALIFY point_no > 2016
