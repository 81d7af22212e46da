-- Every value cell of the six metric tables, uncleaned.
SELECT 'vm' AS provider, host_name AS host_id, 'cpu' AS metric, 'cpu' AS family, datetime AS ts,
       mean_cpu_usage AS value
FROM vm_cpu
UNION ALL SELECT 'vm', host_name, 'memory', 'memory', datetime, mean_memory_usage FROM vm_memory
UNION ALL SELECT 'vm', host_name, 'network-in', 'network', datetime, mean_network_in_bytes FROM vm_network
UNION ALL SELECT 'vm', host_name, 'network-out', 'network', datetime, mean_network_out_bytes FROM vm_network
UNION ALL SELECT 'vm', host_name, 'diskio-read', 'diskio', datetime, mean_read_bytes FROM vm_diskio
UNION ALL SELECT 'vm', host_name, 'diskio-write', 'diskio', datetime, mean_write_bytes FROM vm_diskio
UNION ALL SELECT 'vm', host_name, 'filesystem', 'filesystem', datetime, mean_filesystem_usage FROM vm_filesystem
UNION ALL SELECT 'pod', host_name, 'cpu', 'pod', datetime, mean_cpu_usage FROM pod_metrics
UNION ALL SELECT 'pod', host_name, 'memory', 'pod', datetime, mean_memory_usage FROM pod_metrics
