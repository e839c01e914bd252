WITH points AS (
  SELECT id, TRY_CAST("gegrLat" AS DOUBLE) AS lat, TRY_CAST("gegrLon" AS DOUBLE) AS lon FROM stations),
places AS (
  SELECT DISTINCT coord_lat, coord_lon FROM weather_archive
  WHERE coord_lat BETWEEN -90 AND 90 AND coord_lon BETWEEN -180 AND 180),
pairs AS (
  SELECT p.id, p.lat, p.lon, w.coord_lat, w.coord_lon,
         2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(w.coord_lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(w.coord_lat)) * pow(sin(radians(w.coord_lon - p.lon) / 2), 2)))) AS distance_m
  FROM points p CROSS JOIN places w
  WHERE p.lat > 0 AND p.lat <= 90 AND p.lon BETWEEN -180 AND 180),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(distance_m, 6), coord_lat, coord_lon) AS place FROM pairs)
SELECT id AS station_id, coord_lat, coord_lon, distance_m,
       round(lat::DECIMAL(18, 10), 4) = round(coord_lat::DECIMAL(18, 10), 4)
         AND round(lon::DECIMAL(18, 10), 4) = round(coord_lon::DECIMAL(18, 10), 4) AS same_key
FROM ranked WHERE place = 1
