WITH voices AS (
    SELECT provider, host_id, count(DISTINCT value) AS n
    FROM {all_readings}
    WHERE metric = 'cpu'
    GROUP BY provider, host_id, ts
)
SELECT provider, host_id, count(*) AS moments, count(*) FILTER (n > 1) AS contested_moments,
       avg(n) AS machines, max(n) AS most_machines
FROM voices
GROUP BY provider, host_id
HAVING contested_moments >= 10 AND 5 * contested_moments >= moments
