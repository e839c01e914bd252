-- Every raw pollutant spelling with its canonical code, display name and row count.
WITH raw AS (
    SELECT param.paramCode AS raw FROM sensors
    UNION ALL SELECT param.paramFormula FROM sensors
    UNION ALL SELECT parameter FROM measurements
),
counted AS (SELECT raw, count(*) AS rows FROM raw WHERE raw IS NOT NULL GROUP BY raw),
coded AS (SELECT raw, replace(upper(trim(raw)), '.', '') AS code, rows FROM counted)
SELECT raw, code, CASE WHEN code = 'PM25' THEN 'PM2.5' ELSE code END AS display,
       code IN ('NO2', 'O3', 'PM10', 'PM25') AS forecast, rows
FROM coded
