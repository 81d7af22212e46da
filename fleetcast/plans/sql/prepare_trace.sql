WITH tail AS (
    SELECT *, row_number() OVER (PARTITION BY provider, host_id ORDER BY seq DESC) - 1 AS age
    FROM usage_trace
    QUALIFY age < 187962
),
cells AS (
    SELECT seq, provider, host_id, age, unnest([1, 2, 3, 4]) AS k,
           unnest([cpu_util_percent, mem_util_percent, net_in, net_out]) AS x
    FROM tail
),
known AS (SELECT * FROM cells WHERE isfinite(x)),
filled AS (
    SELECT c.seq, c.provider, c.host_id, c.age, c.k,
           if(b.age < a.age, a.x + (b.x - a.x) * (a.age - c.age) / (a.age - b.age), a.x) AS x
    FROM cells c
    ASOF LEFT JOIN known a ON c.provider = a.provider AND c.host_id = a.host_id AND c.k = a.k AND c.seq >= a.seq
    ASOF LEFT JOIN known b ON c.provider = b.provider AND c.host_id = b.host_id AND c.k = b.k AND c.seq <= b.seq
)
SELECT seq, provider, host_id, TIMESTAMP '2024-05-01 00:00:00' - to_minutes(age) AS ts,
       max(x) FILTER (k = 1) AS cpu_util_percent, max(x) FILTER (k = 2) AS mem_util_percent,
       max(x) FILTER (k = 3) AS net_in, max(x) FILTER (k = 4) AS net_out, avg(x) FILTER (k >= 3) AS net
FROM filled
GROUP BY 1, 2, 3, 4
