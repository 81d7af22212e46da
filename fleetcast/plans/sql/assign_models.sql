WITH choices AS (
    SELECT if(contains(pvdr_id, 'openstack'), 'vm', 'pod') AS provider, algo_id, algorithm_nm AS registered
    FROM algorithm_registry
    WHERE usg_at = 'Y' AND pvdr_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY provider ORDER BY algo_id DESC) = 1
)
SELECT *, if(registered IN ('Auto arima', 'Autoreg'), registered, 'Prophet') AS model
FROM (SELECT DISTINCT provider, host_id, metric FROM {all_readings})
LEFT JOIN (SELECT * FROM choices QUALIFY count(*) OVER () = 2) USING (provider)
