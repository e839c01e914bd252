-- Per location, one row per time with the greatest value per grid parameter.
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
)
SELECT location, date, row_number() OVER (PARTITION BY location ORDER BY date DESC)::INTEGER AS position,
       pm25, pm10, o3, no2, so2, co, bc
FROM grid
