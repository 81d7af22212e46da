-- The three months up to the default decomposition run.
SELECT * FROM {all_readings} WHERE ts > TIMESTAMP '2024-01-30 13:00:00' AND ts <= TIMESTAMP '2024-04-30 13:00:00'
