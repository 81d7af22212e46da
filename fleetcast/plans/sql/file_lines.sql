-- The non-empty lines after each delivered file's header, with their verdicts.
WITH files AS (
    SELECT *, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines FROM metric_files
),
numbered AS (
    SELECT file_id, file_name, arrived_at, string_split(lines[1], ',') AS header,
           unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM files
)
SELECT *,
       string_split(line, ',') AS fields,
       fields[list_position(header, 'host_name')] AS host_id,
       fields[list_position(header, 'datetime')] AS written,
       try_strptime(written, '%Y-%m-%d %H:%M:%S') AS ts,
       CASE WHEN len(fields) <> len(header) THEN 'bad_shape'
            WHEN ts IS NULL OR year(ts) < 1 OR strftime(ts, '%Y-%m-%d %H:%M:%S') <> written THEN 'bad_time'
            WHEN coalesce(host_id, '') = '' THEN 'bad_host'
            ELSE 'good' END AS verdict
FROM numbered
WHERE line_no > 1 AND line <> ''
