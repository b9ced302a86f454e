WITH parsed AS (
    SELECT response_id, region, http_status, try_cast(payload AS JSON) -> 'hourly' AS hourly,
           json_extract(hourly, '$.time[*]') AS written_times,
           json_extract(hourly, '$.temperature_2m[*]') AS written_values
    FROM weather_responses
),
typed AS (
    SELECT *,
           [if(regexp_full_match(t ->> '$', '\d{4}-\d\d-\d\dT\d\d:\d\d'), try_strptime(t ->> '$', '%Y-%m-%dT%H:%M'), NULL)
            FOR t IN written_times] AS times,
           [try_cast(try_cast(v::VARCHAR AS DECIMAL(38,2)) AS DECIMAL(5,2)) FOR v IN written_values] AS temperatures
    FROM parsed
),
paired AS (
    SELECT *, [p[1] FOR p IN list_zip(times, temperatures) IF p[1] IS NOT NULL AND p[2] IS NOT NULL] AS measured
    FROM typed
)
SELECT response_id, region, times, temperatures,
       CASE WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(hourly, '$.time') IS DISTINCT FROM 'ARRAY'
                 OR json_type(hourly, '$.temperature_2m') IS DISTINCT FROM 'ARRAY'
                 OR list_count(times) + list_count(temperatures)
                    < len([e FOR e IN written_times || written_values IF json_type(e) <> 'NULL']) THEN 'ill_formed'
            WHEN len(times) <> len(temperatures) THEN 'unequal_lengths'
            WHEN list_unique(measured) < len(measured) THEN 'repeated_hour'
       END AS reason
FROM paired
