-- Each sensor's hourly values beside those of the same pollutant within 100 km.
WITH placed AS (
    SELECT id AS station_id, radians(TRY_CAST(gegrLat AS DOUBLE)) AS lat, radians(TRY_CAST(gegrLon AS DOUBLE)) AS lon FROM stations
    WHERE TRY_CAST(gegrLat AS DOUBLE) > 0 AND TRY_CAST(gegrLat AS DOUBLE) <= 90 AND TRY_CAST(gegrLon AS DOUBLE) BETWEEN -180 AND 180
),
known AS (
    SELECT s.id AS sensor_id, replace(upper(s.param.paramCode), '.', '') AS pollutant, p.*
    FROM sensors s JOIN placed p ON p.station_id = s.station_id
    WHERE replace(upper(s.param.paramCode), '.', '') IN ('NO2', 'O3', 'PM10', 'PM25')
),
pairs AS (
    SELECT a.sensor_id, b.sensor_id AS near FROM known a JOIN known b ON a.pollutant = b.pollutant AND a.station_id <> b.station_id
    WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 100
),
walls AS (
    SELECT sensor_id, measurement_value AS v, try_strptime(measurement_date, '%Y-%m-%d %H:%M:%S') AS wall FROM air_archive
),
hourly AS (
    SELECT sensor_id, timezone('UTC', timezone('Europe/Warsaw', wall)) AS hour, min(v) AS v FROM walls
    WHERE v IS NOT NULL AND NOT isnan(v) AND wall IS NOT NULL AND timezone('Europe/Warsaw', timezone('Europe/Warsaw', wall)) = wall
    GROUP BY ALL
),
around AS (
    SELECT p.sensor_id, h.hour, median(h.v) AS middle, min(h.v) AS low, max(h.v) AS high, count(*) AS n
    FROM pairs p JOIN hourly h ON h.sensor_id = p.near GROUP BY ALL
),
compared AS (
    SELECT h.sensor_id, count(*) AS hours, median(h.v - a.middle) AS bias, count(*) FILTER (WHERE a.n >= 2 AND (h.v < low OR h.v > high)) AS outside
    FROM hourly h JOIN around a ON a.sensor_id = h.sensor_id AND a.hour = h.hour GROUP BY ALL
)
SELECT k.sensor_id, k.pollutant, (SELECT count(*) FROM pairs p WHERE p.sensor_id = k.sensor_id) AS neighbours,
       coalesce(c.hours, 0) AS hours, c.bias, coalesce(c.outside, 0) AS outside
FROM known k LEFT JOIN compared c ON c.sensor_id = k.sensor_id
