-- One hourly weather row per list element of the accepted history files.
WITH files AS (
    SELECT TRY_CAST(regexp_extract(source_file, '^(-?[0-9]+(?:\.[0-9]+)?)_(-?[0-9]+(?:\.[0-9]+)?)\.json$', 1) AS DOUBLE) AS lat,
           TRY_CAST(regexp_extract(source_file, '^(-?[0-9]+(?:\.[0-9]+)?)_(-?[0-9]+(?:\.[0-9]+)?)\.json$', 2) AS DOUBLE) AS lng,
           list
    FROM weather_history
    WHERE (code IS NULL OR code <> 400000) AND list IS NOT NULL
),
items AS (SELECT lat, lng, UNNEST(list) AS e FROM files)
SELECT lat, lng, e.dt::BIGINT AS time_unix, e.main.temp AS main_temp, e.main.pressure::INTEGER AS main_pressure,
       e.main.humidity::INTEGER AS main_humidity, e.wind.speed AS wind_speed, e.wind.deg AS wind_deg,
       e.clouds."all"::INTEGER AS clouds_all, coalesce(e.snow."1h", 0.0) AS snow_1h, coalesce(e.rain."1h", 0.0) AS rain_1h
FROM items
