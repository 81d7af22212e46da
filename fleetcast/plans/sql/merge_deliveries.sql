WITH history AS (SELECT provider, host_id, metric, ts, avg(value) AS stored FROM {all_readings} GROUP BY ALL),
winners AS (
    SELECT provider, host_id, metric, ts, last(value ORDER BY arrived_at, file_id, line_no) AS delivered
    FROM {ingest_metric_files} JOIN metric_files USING (file_id)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT provider, host_id, metric, ts, coalesce(delivered, stored) AS value,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN delivered IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM history FULL JOIN winners USING (provider, host_id, metric, ts)
