WITH readings AS {all_readings}
SELECT * EXCLUDE (t, n) FROM {series_of_readings}
