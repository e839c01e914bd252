-- Placed registry stations whose weather history file has not been saved.
WITH saved AS (
    SELECT TRY_CAST(regexp_extract(source_file, '^(-?[0-9]+(?:\.[0-9]+)?)_(-?[0-9]+(?:\.[0-9]+)?)\.json$', 1) AS DOUBLE) AS lat,
           TRY_CAST(regexp_extract(source_file, '^(-?[0-9]+(?:\.[0-9]+)?)_(-?[0-9]+(?:\.[0-9]+)?)\.json$', 2) AS DOUBLE) AS lng
    FROM weather_history
)
SELECT station_code, lat, lng FROM station_registry r
WHERE lat > 0 AND NOT EXISTS (SELECT 1 FROM saved s WHERE s.lat = r.lat AND s.lng = r.lng)
