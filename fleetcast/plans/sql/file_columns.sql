-- The metrics that each source file carries.
SELECT *
FROM (VALUES
    ('cpu.csv', 'vm', 'cpu', 'mean_cpu_usage'),
    ('memory.csv', 'vm', 'memory', 'mean_memory_usage'),
    ('network.csv', 'vm', 'network-in', 'mean_network_in_bytes'),
    ('network.csv', 'vm', 'network-out', 'mean_network_out_bytes'),
    ('diskio.csv', 'vm', 'diskio-read', 'mean_read_bytes'),
    ('diskio.csv', 'vm', 'diskio-write', 'mean_write_bytes'),
    ('filesystem.csv', 'vm', 'filesystem', 'mean_filesystem_usage'),
    ('pod.csv', 'pod', 'cpu', 'mean_cpu_usage'),
    ('pod.csv', 'pod', 'memory', 'mean_memory_usage')
) AS catalog(file_name, provider, metric, column_name)
