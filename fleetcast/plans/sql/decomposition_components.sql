WITH readings AS {recent_readings}
SELECT provider, host_id, metric, period, ts, value, trend, seasonal, resid FROM {components_of_readings}
