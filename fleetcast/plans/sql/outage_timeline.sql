WITH points AS {regular_series},
gaps AS (
    SELECT provider, host_id, metric, unnest(range(gap_start, gap_end, INTERVAL 5 MINUTE)) AS ts, 'down' AS state
    FROM {series_gaps}
),
ends AS (
    SELECT provider, metric, max(ts) + INTERVAL 5 MINUTE AS ended, max(ended) OVER (PARTITION BY provider, metric) AS now
    FROM points
    GROUP BY provider, host_id, metric
),
states AS (
    SELECT provider, metric, ts, coalesce(state, 'up') AS state
    FROM points LEFT JOIN gaps USING (provider, host_id, metric, ts)
    UNION ALL
    SELECT provider, metric, unnest(range(ended, now, INTERVAL 5 MINUTE)),
           if(now - ended >= INTERVAL 1 HOUR, 'silent', 'awaited')
    FROM ends
),
counts AS (
    SELECT provider, metric, ts, count(*) FILTER (state = 'down') AS hosts_down, count(*) FILTER (state = 'up') AS hosts_up,
           count(*) FILTER (state = 'silent') AS hosts_silent, count(*) AS hosts
    FROM states
    GROUP BY 1, 2, 3
),
runs AS (
    SELECT *, ts - to_minutes(5 * row_number() OVER w) AS run,
           hosts_silent - lag(hosts_silent, 1, 0) OVER (PARTITION BY provider, metric ORDER BY ts) AS lost
    FROM counts
    WINDOW w AS (PARTITION BY provider, metric, hosts_down, hosts_up, hosts_silent, hosts ORDER BY ts)
)
SELECT provider, metric, min(ts) AS start_ts, max(ts) + INTERVAL 5 MINUTE AS end_ts, hosts_down, hosts_up, hosts_silent,
       max(lost) AS newly_silent
FROM runs
WHERE hosts_down + hosts_silent > 0
GROUP BY provider, metric, hosts_down, hosts_up, hosts_silent, hosts, run
