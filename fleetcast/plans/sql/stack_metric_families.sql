SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
FROM {metric_cells}
WHERE ts IS NOT NULL AND host_id IS NOT NULL
