-- The first-order forecast of the relation "readings", in the layout of the forecast table.
WITH series AS {series_of_readings}
SELECT * EXCLUDE (c, phi) FROM {first_order_of_series}
