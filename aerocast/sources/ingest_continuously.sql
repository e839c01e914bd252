-- The newest delivered value of every sensor and hour, from all landed series documents.
WITH readings AS (
    SELECT sensor_id, fetched_at, r.date AS measurement_date, CASE WHEN NOT isnan(r.value) THEN r.value END AS value
    FROM (SELECT sensor_id, fetched_at, unnest("values") AS r FROM sensor_series WHERE error IS NULL)
    WHERE r.date IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, measurement_date
                                 ORDER BY value IS NULL, fetched_at DESC NULLS LAST, value DESC) AS place,
           count(DISTINCT value) OVER (PARTITION BY sensor_id, measurement_date) AS versions
    FROM readings
)
SELECT sensor_id, measurement_date, value AS measurement_value, fetched_at, versions FROM ranked WHERE place = 1
