-- Air messages per 4-hour broker-time window: all, parsable, and distinct sensors.
WITH m AS (
    SELECT timezone('UTC', time_bucket(INTERVAL 4 HOUR, timezone('UTC', timestamp))) AS window_start,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
    FROM air_messages
),
s AS (
    SELECT window_start, ok,
           CASE WHEN json_type(j, '$."sensor_id"') IN ('UBIGINT', 'BIGINT') THEN (j->>'$."sensor_id"')::BIGINT END AS sensor_id
    FROM m
)
SELECT window_start, window_start + INTERVAL 4 HOUR AS window_end, count(*) AS messages,
       count(*) FILTER (WHERE ok) AS parsed, count(DISTINCT sensor_id) AS sensors
FROM s GROUP BY window_start
