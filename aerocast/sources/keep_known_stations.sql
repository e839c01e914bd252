-- Sheet cells whose station code is a registry current or old code.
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
cells AS (
    SELECT sheet, pollutant, codes[i] AS station_code,
           date_trunc('hour', date_trunc('minute', t) + INTERVAL 29 MINUTE) - INTERVAL 1 HOUR AS hour_ts,
           TRY_CAST(replace(trim(cells[i]), ',', '.') AS DOUBLE) AS v
    FROM data, UNNEST(range(2, len(codes) + 1)) AS r(i)
),
known AS (
    SELECT station_code AS code FROM station_registry
    UNION SELECT old_station_code FROM station_registry WHERE old_station_code IS NOT NULL
)
SELECT sheet, pollutant, station_code, hour_ts, CASE WHEN isnan(v) THEN NULL ELSE v END AS value
FROM cells
WHERE station_code IS NOT NULL AND trim(station_code) <> '' AND station_code IN (SELECT code FROM known)
