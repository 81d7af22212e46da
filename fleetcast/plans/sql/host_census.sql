SELECT provider, host_id, metric, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) OVER (PARTITION BY provider, metric) AS n_hosts
FROM {recent_readings}
GROUP BY 1, 2, 3
