-- Per location, the grid columns holding values, with their count.
WITH grid AS (
    SELECT location, date,
           max(value) FILTER (WHERE replace(lower(parameter), '.', '') = 'pm25') AS pm25,
           max(value) FILTER (WHERE replace(lower(parameter), '.', '') = 'pm10') AS pm10,
           max(value) FILTER (WHERE replace(lower(parameter), '.', '') = 'o3') AS o3,
           max(value) FILTER (WHERE replace(lower(parameter), '.', '') = 'no2') AS no2,
           max(value) FILTER (WHERE replace(lower(parameter), '.', '') = 'so2') AS so2,
           max(value) FILTER (WHERE replace(lower(parameter), '.', '') = 'co') AS co,
           max(value) FILTER (WHERE replace(lower(parameter), '.', '') = 'bc') AS bc
    FROM measurements GROUP BY location, date
),
counts AS (
    SELECT location, count(pm25) AS pm25, count(pm10) AS pm10, count(o3) AS o3, count(no2) AS no2,
           count(so2) AS so2, count(co) AS co, count(bc) AS bc
    FROM grid GROUP BY location
),
long AS (UNPIVOT counts ON pm25, pm10, o3, no2, so2, co, bc INTO NAME "column" VALUE "values")
SELECT location, "column", "values" FROM long WHERE "values" > 0
