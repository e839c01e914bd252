-- Current category per location and pollutant at the newest time of the feed.
WITH as_of_t AS (SELECT max(date) AS t FROM measurements),
win AS (
    SELECT location, replace(upper(parameter), '.', '') AS pollutant, date, value
    FROM measurements, as_of_t WHERE date > t - INTERVAL 24 HOUR AND date <= t
),
per_time AS (
    SELECT location, pollutant, date, max(value) AS value FROM win
    WHERE pollutant IN ('PM10', 'PM25', 'O3', 'NO2') GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY location, pollutant ORDER BY date DESC) AS slot FROM per_time),
kept AS (SELECT * FROM ranked WHERE slot <= CASE pollutant WHEN 'NO2' THEN 1 WHEN 'O3' THEN 8 ELSE 24 END),
warnings AS (
    SELECT location, pollutant, max(date) AS newest_date, avg(value) AS average FROM kept GROUP BY ALL
),
categorised AS (SELECT *, CASE WHEN average IS NULL OR isnan(average) THEN 8 ELSE coalesce(CASE
        WHEN pollutant = 'PM10' THEN CASE WHEN average > 0 AND average <= 55 THEN 1 WHEN average > 55 AND average <= 155 THEN 2
            WHEN average > 155 AND average <= 255 THEN 3 WHEN average > 255 AND average <= 355 THEN 4 WHEN average > 355 AND average <= 425 THEN 5
            WHEN average > 425 AND average <= 505 THEN 6 WHEN average > 505 AND average < 604 THEN 7 END
        WHEN pollutant = 'PM25' THEN CASE WHEN average > 0 AND average <= 12.1 THEN 1 WHEN average > 12.1 AND average <= 35.5 THEN 2
            WHEN average > 35.5 AND average <= 55.5 THEN 3 WHEN average > 55.5 AND average <= 150.5 THEN 4 WHEN average > 150.5 AND average <= 250.5 THEN 5
            WHEN average > 250.5 AND average <= 350.5 THEN 6 WHEN average > 350.5 AND average < 500.4 THEN 7 END
        WHEN pollutant = 'O3' THEN CASE WHEN average > 0 AND average <= 108.53 THEN 1 WHEN average > 108.53 AND average <= 139.87 THEN 2
            WHEN average > 139.87 AND average <= 169.42 THEN 3 WHEN average > 169.42 AND average < 208.82 THEN 4 WHEN average > 208.82 THEN 5 END
        WHEN pollutant = 'NO2' THEN CASE WHEN average > 0 AND average <= 101.52 THEN 1 WHEN average > 101.52 AND average <= 189.88 THEN 2
            WHEN average > 189.88 AND average <= 678.68 THEN 3 WHEN average > 678.68 AND average <= 1222 THEN 4 WHEN average > 1222 AND average <= 2350 THEN 5
            WHEN average > 2350 AND average <= 3102 THEN 6 WHEN average > 3102 AND average < 3852.12 THEN 7 END
    END, 8) END AS category FROM warnings)
SELECT location, pollutant, newest_date, average, category::INTEGER AS category FROM categorised
