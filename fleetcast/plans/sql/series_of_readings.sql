-- The gapless series of the relation "readings"; t numbers the points from 0 and n counts them.
WITH buckets AS {buckets_of_readings},
grid AS (
    SELECT provider, host_id, metric, unnest(generate_series(min(ts), max(ts), INTERVAL 5 MINUTE)) AS ts
    FROM buckets
    GROUP BY 1, 2, 3
)
SELECT g.*,
       CASE WHEN a.ts = b.ts THEN a.value
            ELSE a.value + (b.value - a.value) * epoch(g.ts - a.ts) / epoch(b.ts - a.ts) END AS value,
       a.ts <> b.ts AS is_filled,
       row_number() OVER (PARTITION BY g.provider, g.host_id, g.metric ORDER BY g.ts) - 1 AS t,
       count(*) OVER (PARTITION BY g.provider, g.host_id, g.metric) AS n
FROM grid g
ASOF JOIN buckets a ON g.provider = a.provider AND g.host_id = a.host_id AND g.metric = a.metric AND g.ts >= a.ts
ASOF JOIN buckets b ON g.provider = b.provider AND g.host_id = b.host_id AND g.metric = b.metric AND g.ts <= b.ts
