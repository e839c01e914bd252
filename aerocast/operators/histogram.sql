-- 30-bin equal-width density histogram of each pollutant reading of the training table.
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
vals AS (
    SELECT 'NO2_present' AS col, 0 AS o, NO2_present::DOUBLE AS x FROM training
    UNION ALL SELECT 'O3_present' AS col, 1 AS o, O3_present::DOUBLE AS x FROM training
    UNION ALL SELECT 'PM10_present' AS col, 2 AS o, PM10_present::DOUBLE AS x FROM training
    UNION ALL SELECT 'PM25_present' AS col, 3 AS o, PM25_present::DOUBLE AS x FROM training
),
st AS (
    SELECT col, o, min(x) AS lo, max(x) AS hi, count(x) AS n, (max(x) - min(x)) / 30 AS width
    FROM vals WHERE x IS NOT NULL GROUP BY col, o HAVING count(x) > 0
),
binned AS (
    SELECT v.col, v.x, s.lo, s.width, floor((v.x - s.lo) / s.width)::BIGINT AS g
    FROM vals v JOIN st s USING (col) WHERE v.x IS NOT NULL AND s.width > 0
),
fixed AS (
    SELECT col, least(greatest(CASE WHEN x < lo + g * width THEN g - 1 WHEN x >= lo + (g + 1) * width THEN g + 1 ELSE g END,
                               0), 29) AS bin
    FROM binned
    UNION ALL
    SELECT v.col, 0 FROM vals v JOIN st s USING (col) WHERE v.x IS NOT NULL AND s.width = 0
),
counts AS (SELECT col, bin, count(*) AS c FROM fixed GROUP BY col, bin)
SELECT s.col AS "column", b.bin::INTEGER AS bin, s.lo + b.bin * s.width AS lower, s.lo + (b.bin + 1) * s.width AS upper,
       coalesce(c.c, 0)::BIGINT AS count,
       CASE WHEN s.width > 0 THEN coalesce(c.c, 0) / (s.n * s.width) END AS density
FROM st s CROSS JOIN range(0, 30) b(bin) LEFT JOIN counts c ON c.col = s.col AND c.bin = b.bin
