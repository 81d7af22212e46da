-- Cells with a time, a host and a finite value.
SELECT provider, host_id, metric, ts, value
FROM {metric_cells}
WHERE ts IS NOT NULL AND host_id IS NOT NULL AND isfinite(value)
