-- Top 10 cities by their peak pm25 reading, worst first.
WITH r AS (
    SELECT * FROM measurements
    WHERE replace(lower(parameter), '.', '') = 'pm25' AND value IS NOT NULL AND city IS NOT NULL
),
peaks AS (
    SELECT city, country, value AS peak, location, date,
           row_number() OVER (PARTITION BY city, country ORDER BY value DESC, date, location) AS rn
    FROM r
),
ranked AS (
    SELECT row_number() OVER (ORDER BY peak DESC, city, country)::INTEGER AS rank, city, country, peak, location, date
    FROM peaks WHERE rn = 1
)
SELECT * FROM ranked WHERE rank <= 10
