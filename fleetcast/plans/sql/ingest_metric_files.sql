WITH cells AS (
    SELECT *, fields[list_position(header, column_name)] AS cell
    FROM {file_lines} JOIN {file_columns} USING (file_name)
    WHERE verdict = 'good'
)
SELECT file_id, line_no, provider, host_id, metric, ts,
       CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE) END AS value
FROM cells
