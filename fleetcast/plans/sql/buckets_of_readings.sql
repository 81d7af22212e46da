-- The 5-minute means of the relation "readings".
SELECT provider, host_id, metric, time_bucket(INTERVAL 5 MINUTE, ts) AS ts, avg(value) AS value, count(*) AS readings
FROM readings
GROUP BY 1, 2, 3, 4
