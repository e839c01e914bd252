-- Trailing mean over each series' newest N rows, N by pollutant.
WITH r AS (
    SELECT location, replace(upper(parameter), '.', '') AS pollutant, date, value FROM measurements
),
d AS (
    SELECT location, pollutant, date, max(value) AS value FROM r
    WHERE pollutant IN ('PM10', 'PM25', 'O3', 'NO2') GROUP BY ALL
)
SELECT location, pollutant, date,
       CASE pollutant
           WHEN 'NO2' THEN avg(value) OVER (PARTITION BY location, pollutant ORDER BY date ROWS BETWEEN CURRENT ROW AND CURRENT ROW)
           WHEN 'O3' THEN avg(value) OVER (PARTITION BY location, pollutant ORDER BY date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
           ELSE avg(value) OVER (PARTITION BY location, pollutant ORDER BY date ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
       END AS average
FROM d
