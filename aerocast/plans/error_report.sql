-- The persistence error table formatted for display.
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
hourly AS (SELECT station_id, pollutant, hour, min(measurement_value) AS r FROM valid GROUP BY ALL),
pairs AS (
    SELECT p.pollutant, p.r AS prediction, abs((p.r - f.r) / nullif(f.r, 0)) AS error,
           CASE WHEN p.r < 25 THEN 0 WHEN p.r < 50 THEN 1 WHEN p.r >= 50 THEN 2 END AS band
    FROM hourly p JOIN hourly f
      ON f.station_id = p.station_id AND f.pollutant = p.pollutant AND f.hour = p.hour + INTERVAL 1 HOUR
),
ok AS (SELECT * FROM pairs WHERE error IS NOT NULL),
per_band AS (SELECT pollutant, band, avg(error) AS mre, count(*) AS n FROM ok GROUP BY ALL),
grid AS (SELECT DISTINCT pollutant, b AS band FROM per_band, (VALUES (0), (1), (2)) t(b)),
means AS (SELECT pollutant, avg(mre) AS m FROM per_band GROUP BY ALL),
banded AS (
    SELECT g.pollutant, g.band::INTEGER AS band, coalesce(p.mre, m.m) AS mre, coalesce(p.n, 0)::BIGINT AS n
    FROM grid g LEFT JOIN per_band p USING (pollutant, band) JOIN means m USING (pollutant)
)
SELECT pollutant, band,
       CASE band WHEN 0 THEN '<25' WHEN 1 THEN '25-50' WHEN 2 THEN '>50' END AS band_label,
       CASE WHEN mre IS NOT NULL THEN printf('%.2f', round((mre * 100)::DECIMAL(38, 12), 2)) || '%' END AS error_pct
FROM banded
