-- Lowest value of each pollutant per registry station and UTC hour.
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
)
SELECT station_code, hour_ts,
       min(value) FILTER (WHERE pollutant = 'NO2') AS NO2, min(value) FILTER (WHERE pollutant = 'O3') AS O3,
       min(value) FILTER (WHERE pollutant = 'PM10') AS PM10, min(value) FILTER (WHERE pollutant = 'PM25') AS PM25
FROM resolved GROUP BY station_code, hour_ts
