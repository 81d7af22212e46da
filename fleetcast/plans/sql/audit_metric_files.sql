WITH needs AS (
    SELECT file_name, list(column_name) || ['datetime', 'host_name'] AS needed FROM {file_columns} GROUP BY 1
),
verdicts AS (SELECT file_id, histogram(verdict) AS lines FROM {file_lines} GROUP BY 1)
SELECT file_id,
       CASE WHEN needed IS NULL THEN 'unknown_name'
            WHEN csv_text = '' THEN 'empty'
            WHEN NOT list_has_all(string_split(string_split_regex(csv_text, '\r?\n')[1], ','), needed) THEN 'bad_header'
            ELSE 'ok' END AS status,
       coalesce(lines['bad_shape'], 0)::BIGINT AS bad_shape,
       coalesce(lines['bad_time'], 0)::BIGINT AS bad_time,
       coalesce(lines['bad_host'], 0)::BIGINT AS bad_host,
       coalesce(lines['good'], 0)::BIGINT AS good_lines,
       nullif(first_value(file_id) OVER (PARTITION BY file_name, csv_text ORDER BY arrived_at, file_id), file_id)
           AS resend_of
FROM metric_files LEFT JOIN needs USING (file_name) LEFT JOIN verdicts USING (file_id)
