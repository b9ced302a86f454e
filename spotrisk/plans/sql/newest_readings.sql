SELECT region, time_utc + INTERVAL 10 HOUR AS nem_hour, temperature_2m, reading_id
FROM weather_feed
WHERE time_utc IS NOT NULL AND temperature_2m IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region, time_utc ORDER BY reading_id DESC) = 1
