WITH unmeasured AS (
    SELECT region, date_trunc('hour', settlement_date) AS nem_hour, (settlement_date - INTERVAL 10 HOUR)::DATE AS day
    FROM ({feature_view})
    WHERE temperature_2m IS NULL
),
starts AS (
    SELECT region, day AS start_date FROM unmeasured
    EXCEPT
    SELECT region, day + 1 FROM unmeasured
)
SELECT unmeasured.region, start_date, max(day) AS end_date, count(DISTINCT nem_hour) AS missing_hours,
       count(*) AS intervals
FROM unmeasured ASOF JOIN starts ON unmeasured.region = starts.region AND day >= start_date
GROUP BY ALL
