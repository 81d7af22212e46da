WITH readings AS (SELECT * FROM {recent_readings} WHERE provider = 'vm'),
tasks AS (
    SELECT unnest(['diskio-write', 'diskio-read', 'network-in', 'network-out', 'filesystem', 'cpu', 'memory'])
               AS metric,
           unnest([1, 2, 3, 4, 5, 6, 7]) AS task_no
)
SELECT metric, task_no, 'success' AS status, if(task_no <= 3, 1, 2) AS attempt, count(n) AS hosts,
       count(*) FILTER (n >= 864) AS decomposed_hosts,
       sum(if(n >= 864, n, 0) + if(n >= 6048, n, 0))::BIGINT AS component_rows
FROM tasks LEFT JOIN (SELECT DISTINCT host_id, metric, n FROM {series_of_readings}) USING (metric)
GROUP BY metric, task_no
