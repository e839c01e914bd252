-- Severity colour of each station from its highest forecast.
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
),
wobjects AS (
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
),
a AS (
    SELECT round(station_gegrLat::DECIMAL(18, 6), 4)::DOUBLE AS lat, round(station_gegrLon::DECIMAL(18, 6), 4)::DOUBLE AS lon,
           timestamp AS air_timestamp, station_gegrLat, station_gegrLon, station_id, station_name, sensor_id,
           sensor_param_code, measurement_date, measurement_value
    FROM parsed_air_messages WHERE station_gegrLat IS NOT NULL AND station_gegrLon IS NOT NULL
),
w AS (
    SELECT round(coord_lat::DECIMAL(18, 6), 4)::DOUBLE AS lat, round(coord_lon::DECIMAL(18, 6), 4)::DOUBLE AS lon,
           timestamp AS weather_timestamp, main_temp, main_pressure, main_humidity, wind_speed, wind_deg, clouds_all,
           snow_1h, rain_1h
    FROM parsed_weather_messages WHERE coord_lat IS NOT NULL AND coord_lon IS NOT NULL
),
pairs AS (
    SELECT a.*, w.* EXCLUDE (lat, lon) FROM a JOIN w
      ON w.lat = a.lat AND w.lon = a.lon
     AND w.weather_timestamp BETWEEN a.air_timestamp - INTERVAL 90 SECOND AND a.air_timestamp + INTERVAL 90 SECOND
),
fp AS (
    SELECT *, replace(upper(sensor_param_code), '.', '') AS pollutant FROM pairs
    WHERE replace(upper(sensor_param_code), '.', '') IN ('NO2', 'O3', 'PM10', 'PM25') AND measurement_value IS NOT NULL
),
view AS (
    SELECT station_gegrLon AS longitude, station_gegrLat AS latitude, pollutant, station_name,
           weather_timestamp AS timestamp, measurement_value AS prediction
    FROM (SELECT *, row_number() OVER (PARTITION BY station_gegrLon, station_gegrLat, pollutant
                    ORDER BY weather_timestamp DESC, air_timestamp DESC, sensor_id DESC NULLS LAST,
                             measurement_value DESC) AS rn FROM fp)
    WHERE rn = 1
),
summary AS (
    SELECT station_name, longitude, latitude, max(timestamp) AS timestamp,
           max(prediction) FILTER (WHERE pollutant = 'NO2') AS NO2, max(prediction) FILTER (WHERE pollutant = 'O3') AS O3,
           max(prediction) FILTER (WHERE pollutant = 'PM10') AS PM10, max(prediction) FILTER (WHERE pollutant = 'PM25') AS PM25
    FROM view GROUP BY station_name, longitude, latitude
),
worst AS (SELECT station_name, longitude, latitude, greatest(NO2, O3, PM10, PM25) AS worst FROM summary)
SELECT station_name, longitude, latitude, worst,
       CASE WHEN worst < 15 THEN 'green' WHEN worst < 30 THEN 'yellow' WHEN worst < 45 THEN 'orange'
            WHEN worst < 60 THEN 'red' WHEN worst >= 60 THEN 'brown' END AS severity
FROM worst
