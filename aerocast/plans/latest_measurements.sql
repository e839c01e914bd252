-- Latest measurement of each parameter at each location.
WITH r AS (
    SELECT location, parameter, date, value, unit,
           row_number() OVER (PARTITION BY location, parameter
                              ORDER BY date DESC, value IS NOT NULL DESC, value DESC, unit DESC) AS rn
    FROM measurements
)
SELECT location, parameter, date, value, unit FROM r WHERE rn = 1
