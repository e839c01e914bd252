-- The newest-reading time shared by most sensors and whether it is stale.
WITH docs AS (
    SELECT sensor_id, fetched_at,
           list_max(list_filter(list_transform("values", lambda e: e.date), lambda d: d IS NOT NULL)) AS newest_text,
           error
    FROM sensor_series
),
parsed AS (
    SELECT sensor_id, fetched_at, try_strptime(newest_text, '%Y-%m-%d %H:%M:%S') AS wall, error FROM docs
),
newest AS (
    SELECT sensor_id, fetched_at,
           coalesce(CASE WHEN error IS NULL AND wall IS NOT NULL
                          AND timezone('Europe/Warsaw', timezone('Europe/Warsaw', wall)) = wall
                         THEN timezone('UTC', timezone('Europe/Warsaw', wall)) END,
                    TIMESTAMP '1970-01-01 00:00:00') AS newest
    FROM parsed
),
per_sensor AS (
    SELECT sensor_id, newest AS newest_reading FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY fetched_at DESC, newest DESC) AS rn FROM newest)
    WHERE rn = 1
),
as_of_t AS (SELECT max(fetched_at) AS t FROM sensor_series),
counts AS (SELECT newest_reading, count(*) AS sensors FROM per_sensor GROUP BY newest_reading),
best AS (SELECT * FROM counts ORDER BY sensors DESC, newest_reading LIMIT 1)
SELECT newest_reading AS common_newest, sensors,
       epoch_us(as_of_t.t) - epoch_us(newest_reading) > 3607200000 AS stale
FROM best, as_of_t
