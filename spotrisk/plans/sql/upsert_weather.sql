SELECT region, nem_hour, merged.temperature_2m, old.temperature_2m AS previous_temperature,
       CASE WHEN old.region IS NULL THEN 'inserted'
            WHEN old.temperature_2m IS DISTINCT FROM merged.temperature_2m THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ({stream_weather_upsert}) merged LEFT JOIN hourly_weather old USING (region, nem_hour)
