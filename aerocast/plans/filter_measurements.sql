-- pm25 rows of the busiest country over the whole span of the feed, by whole UTC days.
WITH top AS (
    SELECT country FROM measurements GROUP BY country ORDER BY count(*) DESC, country LIMIT 1
),
span AS (
    SELECT timezone('UTC', min(date))::DATE AS d0, timezone('UTC', max(date))::DATE AS d1 FROM measurements
)
SELECT location, city, m.country, parameter, value, unit, date
FROM measurements m, top, span
WHERE m.country = top.country AND replace(lower(parameter), '.', '') = 'pm25'
  AND timezone('UTC', date) >= d0 AND timezone('UTC', date) < d1 + INTERVAL 1 DAY
