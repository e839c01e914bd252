-- Archive rows of files flushed within seven days before the newest flush date, with flush time.
WITH f AS (
    SELECT *, try_strptime(regexp_extract(source_file,
              '^parquet_data_([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}$', 1), '%Y-%m-%d-%H-%M') AS flush_time
    FROM air_archive
),
bound AS (SELECT max(flush_time)::DATE - INTERVAL 7 DAY AS start FROM f)
SELECT source_file, station_id, sensor_id, sensor_param_code, measurement_key, measurement_date, measurement_value,
       flush_time
FROM f, bound WHERE flush_time::DATE >= bound.start
