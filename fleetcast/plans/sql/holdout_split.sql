WITH points AS (
    SELECT provider, host_id, unnest(['cpu', 'memory', 'network']) AS resource, seq,
           unnest([cpu_util_percent, mem_util_percent, net]) AS value
    FROM {prepare_trace}
)
SELECT provider, host_id, resource, seq, row_number() OVER (w ORDER BY seq) AS point_no, value,
       if(row_number() OVER (w ORDER BY seq DESC) <= 288, 'val', 'train') AS split_name
FROM points
WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY provider, host_id, resource)
