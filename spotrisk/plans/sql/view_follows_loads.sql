WITH loaded_prices AS ({price_load}), loaded_weather AS ({weather_load})
SELECT stage, region, count(*) AS row_count, count(*) FILTER (rrp > 300) AS spike_count,
       count(rrp_prev_interval) AS live_rows,
       count(rrp_prev_interval) FILTER (temperature_2m IS NOT NULL) AS forecast_rows,
       max(settlement_date) AS latest_ts, avg(rrp_prev_interval) AS avg_previous_price,
       avg(rrp_rolling_1hr) AS avg_rolling_price, avg(temperature_2m) AS avg_temperature
FROM (
    SELECT 'start' AS stage, * FROM ({feature_view})
    UNION ALL
    SELECT 'prices_loaded', *
    FROM (WITH prices AS (FROM loaded_prices), weather AS (FROM hourly_weather) {feature_columns})
    UNION ALL
    SELECT 'weather_loaded', *
    FROM (WITH prices AS (FROM loaded_prices), weather AS (FROM loaded_weather) {feature_columns})
)
GROUP BY ALL
