-- Distinct parsed station places north of latitude 0, with their station count.
WITH p AS (SELECT TRY_CAST(gegrLat AS DOUBLE) AS lat, TRY_CAST(gegrLon AS DOUBLE) AS lon FROM stations)
SELECT lat, lon, count(*) AS stations FROM p
WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat > 0
GROUP BY lat, lon
