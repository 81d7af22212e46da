WITH lines AS (
    SELECT *, epoch(arrived_at - ts) AS delay,
           ts::DATE + (ts::TIME > TIME '17:00:00')::INT + TIME '17:00:00' AS next_run
    FROM {file_lines} SEMI JOIN {file_columns} USING (file_name)
    WHERE verdict = 'good'
)
SELECT file_name, arrived_at::DATE AS arrival_date, count(*) AS good_lines, avg(delay) AS mean_delay_s,
       max(delay) AS max_delay_s, count(*) FILTER (next_run < arrived_at) AS missed_run
FROM lines
GROUP BY 1, 2
