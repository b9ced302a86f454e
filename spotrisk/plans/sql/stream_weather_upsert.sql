SELECT region, nem_hour, coalesce(readings.temperature_2m, old.temperature_2m) AS temperature_2m, reading_id
FROM hourly_weather old FULL JOIN ({newest_readings}) readings USING (region, nem_hour)
