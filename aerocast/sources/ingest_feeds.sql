-- Flat air records, one per successful series document, with station and sensor attributes.
SELECT CAST(st.id AS VARCHAR) AS station_id, st.stationName AS station_name,
       TRY_CAST(st.gegrLat AS DOUBLE) AS station_gegrLat, TRY_CAST(st.gegrLon AS DOUBLE) AS station_gegrLon,
       se.id AS sensor_id, se.param.idParam AS sensor_param_id, se.param.paramCode AS sensor_param_code,
       se.param.paramFormula AS sensor_param_formula, se.param.paramName AS sensor_param_name,
       s."values"[1].date AS measurement_date, s."values"[1].value AS measurement_value, s.fetched_at
FROM sensor_series s
JOIN sensors se ON se.id = s.sensor_id
JOIN stations st ON st.id = se.station_id
WHERE s.error IS NULL
