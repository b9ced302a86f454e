-- The feature rows of two relations, prices and weather, that the enclosing statement defines.
SELECT settlement_date, region, total_demand, rrp,
       hour(settlement_date)::INT AS hour_of_day,
       month(settlement_date)::INT AS month_num,
       if(isodow(settlement_date) > 5, 'weekend', 'weekday') AS day_type,
       CASE WHEN month_num IN (12, 1, 2) THEN 'summer'
            WHEN month_num IN (3, 4, 5) THEN 'autumn'
            WHEN month_num IN (6, 7, 8) THEN 'winter'
            ELSE 'spring' END AS season,
       (hour_of_day IN (17, 18, 19, 20))::INT AS is_peak_hour,
       lag(rrp) OVER series AS rrp_prev_interval,
       (100 * sum(rrp) OVER series)::DOUBLE / (100 * count(rrp) OVER series) AS rrp_rolling_1hr,
       (strftime(settlement_date, '%Y-%m') = '2025-06')::INT AS is_known_outage_period,
       coalesce(rrp > 300, false)::INT AS is_spike,
       temperature_2m,
       CASE WHEN temperature_2m >= 30 OR temperature_2m <= 5 THEN 1 ELSE 0 END AS is_temp_extreme
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, settlement_date) AS nem_hour FROM prices) hourly
LEFT JOIN weather USING (region, nem_hour)
WINDOW series AS (PARTITION BY region ORDER BY settlement_date ROWS 11 PRECEDING)
