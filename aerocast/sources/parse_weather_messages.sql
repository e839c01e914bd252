-- Typed flat weather records of every weather topic message.
WITH wobjects AS (
    SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j, timestamp
    FROM weather_messages
),
parsed_weather_messages AS (
    SELECT CASE WHEN json_type(j, '$."coord_lon"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."coord_lon"')::DOUBLE END AS coord_lon,
           CASE WHEN json_type(j, '$."coord_lat"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."coord_lat"')::DOUBLE END AS coord_lat,
           CASE WHEN json_type(j, '$."main_temp"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."main_temp"')::DOUBLE END AS main_temp,
           CASE WHEN json_type(j, '$."main_feels_like"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."main_feels_like"')::DOUBLE END AS main_feels_like,
           CASE WHEN json_type(j, '$."main_temp_min"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."main_temp_min"')::DOUBLE END AS main_temp_min,
           CASE WHEN json_type(j, '$."main_temp_max"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."main_temp_max"')::DOUBLE END AS main_temp_max,
           CASE WHEN json_type(j, '$."main_pressure"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."main_pressure"')::INTEGER END AS main_pressure,
           CASE WHEN json_type(j, '$."main_humidity"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."main_humidity"')::INTEGER END AS main_humidity,
           CASE WHEN json_type(j, '$."visibility"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."visibility"')::INTEGER END AS visibility,
           CASE WHEN json_type(j, '$."wind_speed"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."wind_speed"')::DOUBLE END AS wind_speed,
           CASE WHEN json_type(j, '$."wind_deg"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."wind_deg"')::DOUBLE END AS wind_deg,
           CASE WHEN json_type(j, '$."wind_gust"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."wind_gust"')::DOUBLE END AS wind_gust,
           CASE WHEN json_type(j, '$."clouds_all"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."clouds_all"')::INTEGER END AS clouds_all,
           CASE WHEN json_type(j, '$."dt"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."dt"')::BIGINT END AS dt,
           CASE WHEN json_type(j, '$."id"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."id"')::BIGINT END AS id,
           CASE WHEN json_type(j, '$."name"') = 'VARCHAR' THEN j->>'$."name"' END AS name,
           CASE WHEN json_type(j, '$."cod"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."cod"')::INTEGER END AS cod,
           CASE WHEN json_type(j, '$."snow_1h"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."snow_1h"')::DOUBLE END AS snow_1h,
           CASE WHEN json_type(j, '$."rain_1h"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."rain_1h"')::DOUBLE END AS rain_1h, timestamp
    FROM wobjects
)
SELECT * FROM parsed_weather_messages
