-- Lowest reading of each pollutant per rounded place and UTC hour.
WITH readings AS (
    SELECT station_id, sensor_id, station_gegrLat, station_gegrLon, measurement_value,
           replace(upper(sensor_param_code), '.', '') AS pollutant,
           try_strptime(measurement_date, '%Y-%m-%d %H:%M:%S') AS wall
    FROM air_archive
),
valid AS (
    SELECT *, timezone('UTC', timezone('Europe/Warsaw', wall)) AS hour
    FROM readings
    WHERE pollutant IN ('NO2', 'O3', 'PM10', 'PM25') AND wall IS NOT NULL
      AND timezone('Europe/Warsaw', timezone('Europe/Warsaw', wall)) = wall
),
placed AS (
    SELECT round(station_gegrLat::DECIMAL(18, 6), 4)::DOUBLE AS lat, round(station_gegrLon::DECIMAL(18, 6), 4)::DOUBLE AS lng,
           hour, pollutant, measurement_value FROM valid
    WHERE station_gegrLat IS NOT NULL AND station_gegrLon IS NOT NULL
),
pv AS (
    SELECT lat, lng, hour,
           min(measurement_value) FILTER (WHERE pollutant = 'NO2') AS NO2, min(measurement_value) FILTER (WHERE pollutant = 'O3') AS O3,
           min(measurement_value) FILTER (WHERE pollutant = 'PM10') AS PM10, min(measurement_value) FILTER (WHERE pollutant = 'PM25') AS PM25
    FROM placed GROUP BY lat, lng, hour
)
SELECT * FROM pv
