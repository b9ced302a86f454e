SELECT response_id, position::INT AS position, region, time_utc, time_utc + INTERVAL 10 HOUR AS nem_hour, temperature_2m
FROM (
    SELECT response_id, region, unnest(range(len(times))) AS position, unnest(times) AS time_utc,
           unnest(temperatures) AS temperature_2m
    FROM ({checked_responses})
    WHERE reason IS NULL OR reason = 'repeated_hour'
)
