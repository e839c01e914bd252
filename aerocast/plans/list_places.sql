-- Countries, cities per country and locations per city with their sorted position.
WITH names AS (
    SELECT DISTINCT 'country' AS level, NULL::VARCHAR AS parent, country AS name FROM measurements WHERE country IS NOT NULL
    UNION SELECT DISTINCT 'city', country, city FROM measurements WHERE city IS NOT NULL
    UNION SELECT DISTINCT 'location', city, location FROM measurements WHERE city IS NOT NULL AND location IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY level, parent ORDER BY lower(name), name)::INTEGER AS position FROM names
)
SELECT level, parent, name, position FROM ranked WHERE level = 'country' OR position <= 1000
