WITH readings AS {recent_readings}
SELECT * FROM {strength_of_readings}
