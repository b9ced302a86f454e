-- The stored hours, without a response, and every hour that a good response brings.
SELECT region, nem_hour, temperature_2m, NULL::BIGINT AS response_id FROM hourly_weather
UNION ALL
SELECT region, nem_hour, temperature_2m, response_id
FROM ({flatten_weather_json}) hours ANTI JOIN ({weather_response_rejects}) rejects USING (response_id)
WHERE nem_hour IS NOT NULL AND temperature_2m IS NOT NULL
