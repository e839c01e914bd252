-- Next-hour training rows built from the archive.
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
),
wrows AS (
    SELECT round(coord_lat::DECIMAL(18, 6), 4)::DOUBLE AS lat, round(coord_lon::DECIMAL(18, 6), 4)::DOUBLE AS lng,
           timezone('UTC', date_trunc('hour', to_timestamp(dt))) AS hour, dt, main_temp, main_pressure, main_humidity,
           wind_speed, wind_deg, clouds_all, snow_1h, rain_1h
    FROM weather_archive
),
weather AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lat, lng, hour
        ORDER BY dt, main_temp NULLS FIRST, main_pressure NULLS FIRST, main_humidity NULLS FIRST, wind_speed NULLS FIRST,
                 wind_deg NULLS FIRST, clouds_all NULLS FIRST, snow_1h NULLS FIRST, rain_1h NULLS FIRST) AS rn
        FROM wrows) WHERE rn = 1
),
joined AS (
    SELECT p.lat, p.lng, p.hour, NO2, O3, PM10, PM25, main_temp, main_pressure::BIGINT AS main_pressure,
           main_humidity::BIGINT AS main_humidity, wind_speed, wind_deg, clouds_all::BIGINT AS clouds_all,
           coalesce(snow_1h, 0.0) AS snow_1h, coalesce(rain_1h, 0.0) AS rain_1h
    FROM pv p JOIN weather w ON w.lat = p.lat AND w.lng = p.lng AND w.hour = p.hour
)
SELECT j.lat, j.lng, j.hour, j.NO2 AS NO2_present, j.O3 AS O3_present, j.PM10 AS PM10_present, j.PM25 AS PM25_present,
       f.NO2 AS NO2_future, f.O3 AS O3_future, f.PM10 AS PM10_future, f.PM25 AS PM25_future,
       main_temp::DOUBLE AS main_temp, main_pressure::DOUBLE AS main_pressure, main_humidity::DOUBLE AS main_humidity,
       wind_speed::DOUBLE AS wind_speed, wind_deg::DOUBLE AS wind_deg, clouds_all::DOUBLE AS clouds_all,
       snow_1h::DOUBLE AS snow_1h, rain_1h::DOUBLE AS rain_1h,
       month(timezone('Europe/Warsaw', timezone('UTC', j.hour)))::INTEGER AS month,
       hour(timezone('Europe/Warsaw', timezone('UTC', j.hour)))::INTEGER AS hour_of_day,
       (isodow(timezone('Europe/Warsaw', timezone('UTC', j.hour))) - 1)::INTEGER AS weekday
FROM joined j LEFT JOIN pv f ON f.lat = j.lat AND f.lng = j.lng AND f.hour = j.hour + INTERVAL 1 HOUR
WHERE j.NO2 IS NOT NULL OR j.O3 IS NOT NULL OR j.PM10 IS NOT NULL OR j.PM25 IS NOT NULL
