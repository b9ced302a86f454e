WITH hours AS (
    SELECT response_id, nem_hour,
           row_number() OVER (PARTITION BY region, nem_hour ORDER BY response_id NULLS FIRST) AS turn
    FROM ({weather_versions})
),
responses AS (
    SELECT response_id, if(reason IS NULL, 'loaded', 'rejected') AS status,
           count(*) FILTER (turn = 1) AS inserted, count(*) FILTER (turn > 1) AS updated,
           min(nem_hour) AS first_hour, max(nem_hour) AS last_hour
    FROM ({checked_responses}) checked LEFT JOIN hours USING (response_id)
    GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM hourly_weather) + sum(inserted) OVER (ORDER BY response_id))::BIGINT AS table_rows
FROM responses
