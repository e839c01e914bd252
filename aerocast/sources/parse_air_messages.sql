-- Typed air records of every air topic message; malformed messages give null fields.
WITH objects AS (
    SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j, timestamp
    FROM air_messages
),
parsed_air_messages AS (
    SELECT CASE WHEN json_type(j, '$."station_id"') = 'VARCHAR' THEN j->>'$."station_id"' END AS station_id,
           CASE WHEN json_type(j, '$."station_name"') = 'VARCHAR' THEN j->>'$."station_name"' END AS station_name,
           CASE WHEN json_type(j, '$."station_gegrLat"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."station_gegrLat"')::DOUBLE END AS station_gegrLat,
           CASE WHEN json_type(j, '$."station_gegrLon"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."station_gegrLon"')::DOUBLE END AS station_gegrLon,
           CASE WHEN json_type(j, '$."sensor_id"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."sensor_id"')::BIGINT END AS sensor_id,
           CASE WHEN json_type(j, '$."sensor_param_id"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."sensor_param_id"')::INTEGER END AS sensor_param_id,
           CASE WHEN json_type(j, '$."sensor_param_code"') = 'VARCHAR' THEN j->>'$."sensor_param_code"' END AS sensor_param_code,
           CASE WHEN json_type(j, '$."sensor_param_formula"') = 'VARCHAR' THEN j->>'$."sensor_param_formula"' END AS sensor_param_formula,
           CASE WHEN json_type(j, '$."sensor_param_name"') = 'VARCHAR' THEN j->>'$."sensor_param_name"' END AS sensor_param_name,
           CASE WHEN json_type(j, '$."measurement_date"') = 'VARCHAR' THEN j->>'$."measurement_date"' END AS measurement_date,
           CASE WHEN json_type(j, '$."measurement_value"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."measurement_value"')::DOUBLE END AS measurement_value, timestamp
    FROM objects
)
SELECT * FROM parsed_air_messages
