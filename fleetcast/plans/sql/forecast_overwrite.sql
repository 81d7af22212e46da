WITH readings AS (
    SELECT *
    FROM {all_readings}
    WHERE provider = 'vm'
      AND (metric = 'memory' AND ts <= TIMESTAMP '2024-04-29 17:00:00'
           OR metric = 'cpu' AND ts <= TIMESTAMP '2024-04-30 17:00:00')
)
SELECT * FROM {first_order_of_readings}
