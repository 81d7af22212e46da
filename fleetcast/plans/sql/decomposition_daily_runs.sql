WITH history AS (SELECT * FROM {all_readings} WHERE provider = 'pod' OR metric = 'cpu')
SELECT DATE '2024-04-28' AS run_date, * FROM (
    WITH readings AS (SELECT * FROM history WHERE ts > '2024-01-28 13:00:00' AND ts <= '2024-04-28 13:00:00')
    SELECT * FROM {strength_of_readings}
)
UNION ALL
SELECT DATE '2024-04-29', * FROM (
    WITH readings AS (SELECT * FROM history WHERE ts > '2024-01-29 13:00:00' AND ts <= '2024-04-29 13:00:00')
    SELECT * FROM {strength_of_readings}
)
UNION ALL
SELECT DATE '2024-04-30', * FROM (
    WITH readings AS (SELECT * FROM history WHERE ts > '2024-01-30 13:00:00' AND ts <= '2024-04-30 13:00:00')
    SELECT * FROM {strength_of_readings}
)
