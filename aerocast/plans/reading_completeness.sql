-- Per station and forecast pollutant: hours spanned, hours with a reading, and the share.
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
hourly AS (SELECT station_id, pollutant, hour, min(measurement_value) AS r FROM valid GROUP BY ALL)
SELECT station_id, pollutant, min(hour) AS first_hour, max(hour) AS last_hour,
       (epoch(max(hour) - min(hour)) / 3600 + 1)::BIGINT AS hours_expected,
       count(*) AS hours_reported, count(r) AS hours_with_reading,
       count(r) / (epoch(max(hour) - min(hour)) / 3600 + 1) AS completeness
FROM hourly GROUP BY station_id, pollutant
