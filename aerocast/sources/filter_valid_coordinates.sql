-- Registry stations placed north of latitude 0.
SELECT station_code, old_station_code, lat, lng FROM station_registry WHERE lat > 0
