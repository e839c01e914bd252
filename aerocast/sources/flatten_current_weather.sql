-- Flat weather records of the successful current-weather documents.
SELECT station_id, fetched_at, coord.lon AS coord_lon, coord.lat AS coord_lat, weather, base,
       main.temp AS main_temp, main.feels_like AS main_feels_like, main.temp_min AS main_temp_min,
       main.temp_max AS main_temp_max, main.pressure AS main_pressure, main.humidity AS main_humidity,
       main.sea_level AS main_sea_level, main.grnd_level AS main_grnd_level, visibility,
       wind.speed AS wind_speed, wind.deg AS wind_deg, wind.gust AS wind_gust, clouds."all" AS clouds_all, dt,
       sys.type AS sys_type, sys.id AS sys_id, sys.country AS sys_country, sys.sunrise AS sys_sunrise,
       sys.sunset AS sys_sunset, timezone, id, name, cod,
       coalesce(snow."1h", 0.0) AS snow_1h, coalesce(rain."1h", 0.0) AS rain_1h
FROM current_weather WHERE cod = 200
