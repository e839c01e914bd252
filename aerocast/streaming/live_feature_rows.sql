-- Scoring features of each live pair of the forecast pollutants, imputed with training medians.
WITH sel AS (
    SELECT sheet, row_no, cells, replace(upper(split_part(sheet, '_', 2)), '.', '') AS pollutant
    FROM hourly_sheets WHERE contains(sheet, '_1g_')
),
sel2 AS (SELECT * FROM sel WHERE pollutant IN ('NO2', 'O3', 'PM10', 'PM25')),
heads AS (
    SELECT sheet, any_value(cells) FILTER (WHERE row_no = 0) AS row0,
           any_value(cells) FILTER (WHERE row_no = 1) AS row1
    FROM sel2 GROUP BY sheet
),
codes AS (
    SELECT sheet, CASE WHEN coalesce(regexp_full_match(trim(row0[2]), '[0-9]+'), false) THEN row1 ELSE row0 END AS codes
    FROM heads
),
data AS (
    SELECT s.sheet, s.pollutant, s.cells, c.codes, try_strptime(s.cells[1], '%Y-%m-%d %H:%M:%S') AS t
    FROM sel2 s JOIN codes c USING (sheet)
    WHERE try_strptime(s.cells[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
raw_cells AS (
    SELECT sheet, pollutant, codes[i] AS sheet_code,
           date_trunc('hour', date_trunc('minute', t) + INTERVAL 29 MINUTE) - INTERVAL 1 HOUR AS hour_ts,
           TRY_CAST(replace(trim(cells[i]), ',', '.') AS DOUBLE) AS v
    FROM data, UNNEST(range(2, len(codes) + 1)) AS r(i)
),
long_cells AS (
    SELECT sheet, pollutant, sheet_code, hour_ts, CASE WHEN isnan(v) THEN NULL ELSE v END AS value
    FROM raw_cells WHERE sheet_code IS NOT NULL AND trim(sheet_code) <> ''
),
aliases AS (
    SELECT station_code AS code, station_code, lat, lng, false AS is_old FROM station_registry
    UNION ALL
    SELECT old_station_code, station_code, lat, lng, true FROM station_registry WHERE old_station_code IS NOT NULL
),
resolved_codes AS (
    SELECT code, station_code, lat, lng FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY is_old DESC, station_code DESC) AS rn
        FROM aliases WHERE code IS NOT NULL) WHERE rn = 1
),
resolved AS (
    SELECT c.*, a.station_code, a.lat, a.lng FROM long_cells c JOIN resolved_codes a ON a.code = c.sheet_code
),
aligned AS (
    SELECT station_code, lat, lng, hour_ts,
           min(value) FILTER (WHERE pollutant = 'NO2') AS NO2, min(value) FILTER (WHERE pollutant = 'O3') AS O3,
           min(value) FILTER (WHERE pollutant = 'PM10') AS PM10, min(value) FILTER (WHERE pollutant = 'PM25') AS PM25
    FROM resolved GROUP BY station_code, lat, lng, hour_ts
),
present AS (SELECT * FROM aligned WHERE NO2 IS NOT NULL OR O3 IS NOT NULL OR PM10 IS NOT NULL OR PM25 IS NOT NULL),
labelled AS (
    SELECT p.station_code, p.hour_ts, p.lat, p.lng,
           p.NO2 AS NO2_present, p.O3 AS O3_present, p.PM10 AS PM10_present, p.PM25 AS PM25_present,
           f.NO2 AS NO2_future, f.O3 AS O3_future, f.PM10 AS PM10_future, f.PM25 AS PM25_future
    FROM present p LEFT JOIN present f
      ON f.station_code = p.station_code AND f.hour_ts = p.hour_ts + INTERVAL 1 HOUR
),
with_future AS (
    SELECT * FROM labelled
    WHERE NO2_future IS NOT NULL OR O3_future IS NOT NULL OR PM10_future IS NOT NULL OR PM25_future IS NOT NULL
),
wfiles AS (
    SELECT TRY_CAST(regexp_extract(source_file, '^(-?[0-9]+(?:\.[0-9]+)?)_(-?[0-9]+(?:\.[0-9]+)?)\.json$', 1) AS DOUBLE) AS lat,
           TRY_CAST(regexp_extract(source_file, '^(-?[0-9]+(?:\.[0-9]+)?)_(-?[0-9]+(?:\.[0-9]+)?)\.json$', 2) AS DOUBLE) AS lng,
           list
    FROM weather_history WHERE (code IS NULL OR code <> 400000) AND list IS NOT NULL
),
witems AS (SELECT lat, lng, UNNEST(list) AS e FROM wfiles),
wrows AS (
    SELECT lat, lng, to_timestamp(e.dt) AS hour_ts, e.main.temp AS main_temp, e.main.pressure AS main_pressure,
           e.main.humidity AS main_humidity, e.wind.speed AS wind_speed, e.wind.deg AS wind_deg,
           e.clouds."all" AS clouds_all, coalesce(e.snow."1h", 0.0) AS snow_1h, coalesce(e.rain."1h", 0.0) AS rain_1h
    FROM witems
),
weather AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY lat, lng, hour_ts
            ORDER BY main_temp NULLS FIRST, main_pressure NULLS FIRST, main_humidity NULLS FIRST,
                     wind_speed NULLS FIRST, wind_deg NULLS FIRST, clouds_all NULLS FIRST, snow_1h, rain_1h) AS rn
        FROM wrows) WHERE rn = 1
),
training AS (
    SELECT l.station_code, l.hour_ts, l.lat, l.lng,
           NO2_present, O3_present, PM10_present, PM25_present, NO2_future, O3_future, PM10_future, PM25_future,
           w.main_temp::DOUBLE AS main_temp, w.main_pressure::DOUBLE AS main_pressure,
           w.main_humidity::DOUBLE AS main_humidity, w.wind_speed::DOUBLE AS wind_speed,
           w.wind_deg::DOUBLE AS wind_deg, w.clouds_all::DOUBLE AS clouds_all,
           w.snow_1h::DOUBLE AS snow_1h, w.rain_1h::DOUBLE AS rain_1h,
           month(timezone('Europe/Warsaw', l.hour_ts::TIMESTAMPTZ))::INTEGER AS month,
           hour(timezone('Europe/Warsaw', l.hour_ts::TIMESTAMPTZ))::INTEGER AS hour,
           (isodow(timezone('Europe/Warsaw', l.hour_ts::TIMESTAMPTZ)) - 1)::INTEGER AS weekday
    FROM with_future l JOIN weather w
      ON w.lat = l.lat AND w.lng = l.lng AND w.hour_ts::TIMESTAMP = l.hour_ts
),
objects AS (
    SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j, timestamp
    FROM air_messages
),
parsed_air_messages AS (
    SELECT CASE WHEN json_type(j, '$."station_id"') = 'VARCHAR' THEN j->>'$."station_id"' END AS station_id,
           CASE WHEN json_type(j, '$."station_name"') = 'VARCHAR' THEN j->>'$."station_name"' END AS station_name,
           CASE WHEN json_type(j, '$."station_gegrLat"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."station_gegrLat"')::DOUBLE END AS station_gegrLat,
           CASE WHEN json_type(j, '$."station_gegrLon"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."station_gegrLon"')::DOUBLE END AS station_gegrLon,
           CASE WHEN json_type(j, '$."sensor_id"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."sensor_id"')::BIGINT END AS sensor_id,
           CASE WHEN json_type(j, '$."sensor_param_id"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."sensor_param_id"')::INTEGER END AS sensor_param_id,
           CASE WHEN json_type(j, '$."sensor_param_code"') = 'VARCHAR' THEN j->>'$."sensor_param_code"' END AS sensor_param_code,
           CASE WHEN json_type(j, '$."sensor_param_formula"') = 'VARCHAR' THEN j->>'$."sensor_param_formula"' END AS sensor_param_formula,
           CASE WHEN json_type(j, '$."sensor_param_name"') = 'VARCHAR' THEN j->>'$."sensor_param_name"' END AS sensor_param_name,
           CASE WHEN json_type(j, '$."measurement_date"') = 'VARCHAR' THEN j->>'$."measurement_date"' END AS measurement_date,
           CASE WHEN json_type(j, '$."measurement_value"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."measurement_value"')::DOUBLE END AS measurement_value, timestamp
    FROM objects
),
wobjects AS (
    SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j, timestamp
    FROM weather_messages
),
parsed_weather_messages AS (
    SELECT CASE WHEN json_type(j, '$."coord_lon"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."coord_lon"')::DOUBLE END AS coord_lon,
           CASE WHEN json_type(j, '$."coord_lat"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."coord_lat"')::DOUBLE END AS coord_lat,
           CASE WHEN json_type(j, '$."main_temp"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."main_temp"')::DOUBLE END AS main_temp,
           CASE WHEN json_type(j, '$."main_feels_like"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."main_feels_like"')::DOUBLE END AS main_feels_like,
           CASE WHEN json_type(j, '$."main_temp_min"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."main_temp_min"')::DOUBLE END AS main_temp_min,
           CASE WHEN json_type(j, '$."main_temp_max"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."main_temp_max"')::DOUBLE END AS main_temp_max,
           CASE WHEN json_type(j, '$."main_pressure"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."main_pressure"')::INTEGER END AS main_pressure,
           CASE WHEN json_type(j, '$."main_humidity"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."main_humidity"')::INTEGER END AS main_humidity,
           CASE WHEN json_type(j, '$."visibility"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."visibility"')::INTEGER END AS visibility,
           CASE WHEN json_type(j, '$."wind_speed"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."wind_speed"')::DOUBLE END AS wind_speed,
           CASE WHEN json_type(j, '$."wind_deg"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."wind_deg"')::DOUBLE END AS wind_deg,
           CASE WHEN json_type(j, '$."wind_gust"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."wind_gust"')::DOUBLE END AS wind_gust,
           CASE WHEN json_type(j, '$."clouds_all"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."clouds_all"')::INTEGER END AS clouds_all,
           CASE WHEN json_type(j, '$."dt"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."dt"')::BIGINT END AS dt,
           CASE WHEN json_type(j, '$."id"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."id"')::BIGINT END AS id,
           CASE WHEN json_type(j, '$."name"') = 'VARCHAR' THEN j->>'$."name"' END AS name,
           CASE WHEN json_type(j, '$."cod"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."cod"')::INTEGER END AS cod,
           CASE WHEN json_type(j, '$."snow_1h"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."snow_1h"')::DOUBLE END AS snow_1h,
           CASE WHEN json_type(j, '$."rain_1h"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$."rain_1h"')::DOUBLE END AS rain_1h, timestamp
    FROM wobjects
),
a AS (
    SELECT round(station_gegrLat::DECIMAL(18, 6), 4)::DOUBLE AS lat, round(station_gegrLon::DECIMAL(18, 6), 4)::DOUBLE AS lon,
           timestamp AS air_timestamp, station_gegrLat, station_gegrLon, station_id, station_name, sensor_id,
           sensor_param_code, measurement_date, measurement_value
    FROM parsed_air_messages WHERE station_gegrLat IS NOT NULL AND station_gegrLon IS NOT NULL
),
w AS (
    SELECT round(coord_lat::DECIMAL(18, 6), 4)::DOUBLE AS lat, round(coord_lon::DECIMAL(18, 6), 4)::DOUBLE AS lon,
           timestamp AS weather_timestamp, main_temp, main_pressure, main_humidity, wind_speed, wind_deg, clouds_all,
           snow_1h, rain_1h
    FROM parsed_weather_messages WHERE coord_lat IS NOT NULL AND coord_lon IS NOT NULL
),
pairs AS (
    SELECT a.*, w.* EXCLUDE (lat, lon) FROM a JOIN w
      ON w.lat = a.lat AND w.lon = a.lon
     AND w.weather_timestamp BETWEEN a.air_timestamp - INTERVAL 90 SECOND AND a.air_timestamp + INTERVAL 90 SECOND
),
medians AS (
    SELECT median(main_temp) AS main_temp, median(main_pressure) AS main_pressure, median(main_humidity) AS main_humidity,
           median(wind_speed) AS wind_speed, median(wind_deg) AS wind_deg, median(clouds_all) AS clouds_all,
           median(snow_1h) AS snow_1h, median(rain_1h) AS rain_1h, median(month) AS month, median(hour) AS hour,
           median(weekday) AS weekday
    FROM training
),
fp AS (
    SELECT *, replace(upper(sensor_param_code), '.', '') AS pollutant,
           try_strptime(measurement_date, '%Y-%m-%d %H:%M:%S') AS wall
    FROM pairs
    WHERE replace(upper(sensor_param_code), '.', '') IN ('NO2', 'O3', 'PM10', 'PM25') AND measurement_value IS NOT NULL
)
SELECT pollutant, fp.lat, fp.lon, sensor_id, air_timestamp, weather_timestamp, measurement_value,
       coalesce(fp.main_temp::DOUBLE, m.main_temp) AS main_temp, coalesce(fp.main_pressure::DOUBLE, m.main_pressure) AS main_pressure,
       coalesce(fp.main_humidity::DOUBLE, m.main_humidity) AS main_humidity, coalesce(fp.wind_speed, m.wind_speed) AS wind_speed,
       coalesce(fp.wind_deg, m.wind_deg) AS wind_deg, coalesce(fp.clouds_all::DOUBLE, m.clouds_all) AS clouds_all,
       coalesce(fp.snow_1h, m.snow_1h) AS snow_1h, coalesce(fp.rain_1h, m.rain_1h) AS rain_1h,
       coalesce(month(wall), m.month)::INTEGER AS month, coalesce(hour(wall), m.hour)::INTEGER AS hour,
       coalesce(isodow(wall) - 1, m.weekday)::INTEGER AS weekday
FROM fp, medians m
