-- Distinct archived readings with their number of copies.
SELECT station_id, sensor_id, sensor_param_code, measurement_date, measurement_value, count(*) AS copies
FROM air_archive GROUP BY ALL
