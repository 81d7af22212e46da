SELECT provider, host_id, metric, lag(ts) OVER w + INTERVAL 5 MINUTE AS gap_start, ts AS gap_end,
       date_diff('minute', gap_start, gap_end) // 5 AS empty_buckets,
       lag(value) OVER w AS value_before, value AS value_after
FROM {resample_series}
WINDOW w AS (PARTITION BY provider, host_id, metric ORDER BY ts)
QUALIFY empty_buckets >= 12
