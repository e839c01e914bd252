-- Per sheet file: whether it feeds the training table, why not, data and rejected rows.
WITH per AS (
    SELECT sheet,
           count(*) FILTER (WHERE try_strptime(cells[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS data_rows,
           count(*) FILTER (WHERE try_strptime(cells[1], '%Y-%m-%d %H:%M:%S') IS NULL) AS rejected_rows
    FROM hourly_sheets GROUP BY sheet
),
r AS (
    SELECT sheet, replace(upper(split_part(sheet, '_', 2)), '.', '') AS pollutant, data_rows, rejected_rows,
           CASE WHEN NOT contains(sheet, '_1g_') THEN 'not hourly'
                WHEN replace(upper(split_part(sheet, '_', 2)), '.', '') NOT IN ('NO2', 'O3', 'PM10', 'PM25') THEN 'pollutant not forecast'
                WHEN data_rows = 0 THEN 'no data rows' END AS reason
    FROM per
)
SELECT sheet, pollutant, reason IS NULL AS accepted, reason, data_rows, rejected_rows FROM r
