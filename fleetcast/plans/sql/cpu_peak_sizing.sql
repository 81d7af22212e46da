WITH readings AS (SELECT * FROM {all_readings} WHERE metric = 'cpu'),
peaks AS (SELECT provider, host_id, max(predict_value) AS peak_pct FROM {first_order_of_readings} GROUP BY 1, 2)
SELECT provider, host_id, if(isfinite(vcpu * cpu_perf), vcpu * cpu_perf, NULL) AS capacity, peak_pct,
       peak_pct / 100 * capacity AS required
FROM peaks JOIN instance_specs USING (provider, host_id)
