-- Category 1-8 of every forecast-pollutant measurement.
WITH m AS (SELECT location, replace(upper(parameter), '.', '') AS pollutant, date, value FROM measurements)
SELECT location, pollutant, date, value, CASE WHEN value IS NULL OR isnan(value) THEN 8 ELSE coalesce(CASE
        WHEN pollutant = 'PM10' THEN CASE WHEN value > 0 AND value <= 55 THEN 1 WHEN value > 55 AND value <= 155 THEN 2
            WHEN value > 155 AND value <= 255 THEN 3 WHEN value > 255 AND value <= 355 THEN 4 WHEN value > 355 AND value <= 425 THEN 5
            WHEN value > 425 AND value <= 505 THEN 6 WHEN value > 505 AND value < 604 THEN 7 END
        WHEN pollutant = 'PM25' THEN CASE WHEN value > 0 AND value <= 12.1 THEN 1 WHEN value > 12.1 AND value <= 35.5 THEN 2
            WHEN value > 35.5 AND value <= 55.5 THEN 3 WHEN value > 55.5 AND value <= 150.5 THEN 4 WHEN value > 150.5 AND value <= 250.5 THEN 5
            WHEN value > 250.5 AND value <= 350.5 THEN 6 WHEN value > 350.5 AND value < 500.4 THEN 7 END
        WHEN pollutant = 'O3' THEN CASE WHEN value > 0 AND value <= 108.53 THEN 1 WHEN value > 108.53 AND value <= 139.87 THEN 2
            WHEN value > 139.87 AND value <= 169.42 THEN 3 WHEN value > 169.42 AND value < 208.82 THEN 4 WHEN value > 208.82 THEN 5 END
        WHEN pollutant = 'NO2' THEN CASE WHEN value > 0 AND value <= 101.52 THEN 1 WHEN value > 101.52 AND value <= 189.88 THEN 2
            WHEN value > 189.88 AND value <= 678.68 THEN 3 WHEN value > 678.68 AND value <= 1222 THEN 4 WHEN value > 1222 AND value <= 2350 THEN 5
            WHEN value > 2350 AND value <= 3102 THEN 6 WHEN value > 3102 AND value < 3852.12 THEN 7 END
    END, 8) END::INTEGER AS category
FROM m WHERE pollutant IN ('PM10', 'PM25', 'O3', 'NO2')
