-- Every station-hour reading with the same series' reading one hour later.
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
SELECT p.station_id, p.pollutant, p.hour, p.r AS present, f.r AS future
FROM hourly p LEFT JOIN hourly f
  ON f.station_id = p.station_id AND f.pollutant = p.pollutant AND f.hour = p.hour + INTERVAL 1 HOUR
