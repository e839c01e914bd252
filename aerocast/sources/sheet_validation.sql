-- Quality row per sheet file: layout, pollutant, marker, data and other rows, code columns, unknown codes.
WITH heads AS (
    SELECT sheet, any_value(cells) FILTER (WHERE row_no = 0) AS row0, any_value(cells) FILTER (WHERE row_no = 1) AS row1
    FROM hourly_sheets GROUP BY sheet
),
per AS (
    SELECT sheet,
           count(*) FILTER (WHERE try_strptime(cells[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS data_rows,
           count(*) FILTER (WHERE try_strptime(cells[1], '%Y-%m-%d %H:%M:%S') IS NULL) AS other_rows,
           bool_or(coalesce(cells[1] = 'Kod stanowiska', false)) AS m_numbered,
           bool_or(coalesce(cells[1] = 'Czas pomiaru', false)) AS m_unlabelled,
           bool_or(coalesce(cells[1] = 'Czas uśredniania', false)) AS m_coded
    FROM hourly_sheets GROUP BY sheet
),
h2 AS (
    SELECT sheet,
           CASE WHEN coalesce(row0[1] = 'Nr', false) THEN 'numbered'
                WHEN coalesce(trim(row0[1]), '') = '' AND coalesce(trim(row1[1]), '') = '' THEN 'unlabelled'
                ELSE 'coded' END AS layout,
           CASE WHEN coalesce(regexp_full_match(trim(row0[2]), '[0-9]+'), false) THEN row1 ELSE row0 END AS codes
    FROM heads
),
cc AS (
    SELECT sheet, codes[i] AS code FROM h2, UNNEST(range(2, len(codes) + 1)) AS r(i)
    WHERE codes[i] IS NOT NULL AND trim(codes[i]) <> ''
),
known AS (
    SELECT station_code AS code FROM station_registry
    UNION SELECT old_station_code FROM station_registry WHERE old_station_code IS NOT NULL
),
cnt AS (
    SELECT sheet, count(*) AS n_codes, count(*) FILTER (WHERE code NOT IN (SELECT code FROM known)) AS n_unknown
    FROM cc GROUP BY sheet
)
SELECT p.sheet, h.layout, contains(p.sheet, '_1g_') AS hourly, replace(upper(split_part(p.sheet, '_', 2)), '.', '') AS pollutant,
       CASE h.layout WHEN 'numbered' THEN m_numbered WHEN 'unlabelled' THEN m_unlabelled ELSE m_coded END AS has_marker,
       data_rows, other_rows, coalesce(n_codes, 0)::INTEGER AS codes, coalesce(n_unknown, 0)::INTEGER AS unknown_codes
FROM per p JOIN h2 h USING (sheet) LEFT JOIN cnt c USING (sheet)
