-- Alias table: each current or old code to one registry station (old wins, then greatest code).
WITH aliases AS (
    SELECT station_code AS code, station_code, lat, lng, false AS is_old FROM station_registry
    UNION ALL
    SELECT old_station_code, station_code, lat, lng, true FROM station_registry WHERE old_station_code IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY is_old DESC, station_code DESC) AS rn
    FROM aliases WHERE code IS NOT NULL
)
SELECT code, station_code, lat, lng, is_old FROM ranked WHERE rn = 1
