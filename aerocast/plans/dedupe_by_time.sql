-- One measurement per location, parameter and time, preferring a present value.
WITH r AS (
    SELECT location, parameter, date, value, unit,
           count(*) OVER (PARTITION BY location, parameter, date) AS copies,
           row_number() OVER (PARTITION BY location, parameter, date
                              ORDER BY value IS NOT NULL DESC, value DESC, unit DESC) AS rn
    FROM measurements
)
SELECT location, parameter, date, value, unit, copies FROM r WHERE rn = 1
