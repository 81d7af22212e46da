WITH cells AS (
    SELECT provider, metric, count(*) AS total_rows, count(*) FILTER (ts IS NULL OR host_id IS NULL) AS unkeyed
    FROM {metric_cells}
    GROUP BY ALL
),
keys AS (
    SELECT provider, metric, count(*) AS n, count(*) FILTER (value < 0) AS negative, count(DISTINCT value) AS variants
    FROM {all_readings}
    GROUP BY provider, metric, host_id, ts
)
SELECT provider, metric,
       coalesce(max(total_rows), 0) AS total_rows,
       coalesce(max(unkeyed), 0) AS no_time_or_host,
       (coalesce(max(total_rows - unkeyed), 0) - coalesce(sum(n), 0))::BIGINT AS missing_values,
       coalesce(sum(n), 0)::BIGINT AS usable_rows,
       coalesce(sum(negative), 0)::BIGINT AS negative_values,
       coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (variants > 1) AS conflicting_keys
FROM {file_columns} LEFT JOIN cells USING (provider, metric) LEFT JOIN keys USING (provider, metric)
GROUP BY provider, metric
