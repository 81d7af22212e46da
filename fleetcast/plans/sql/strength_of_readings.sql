-- The seasonal strength of each series and period of the relation "readings".
SELECT provider, host_id, metric, period,
       CASE WHEN count(*) < 5 * max(p) THEN NULL
            WHEN var_pop(seasonal + resid) <= 1e-18 * avg(value * value) THEN 0
            ELSE greatest(0, 1 - var_pop(resid) / var_pop(seasonal + resid)) END AS strength,
       strength >= 0.4 AS is_seasonal
FROM {components_of_readings}
GROUP BY 1, 2, 3, 4
