WITH buckets AS {resample_series}
SELECT provider, host_id, a.metric AS metric_a, b.metric AS metric_b, count(*) AS points,
       if(least(max(a.value) - min(a.value), max(b.value) - min(b.value)) < 1e-6, NULL, corr(a.value, b.value))
           AS correlation
FROM buckets a JOIN buckets b USING (provider, host_id, ts)
WHERE a.metric < b.metric
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 48
