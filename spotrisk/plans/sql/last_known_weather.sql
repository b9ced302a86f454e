SELECT p.region, settlement_date, nem_hour AS observed_at, temperature_2m,
       date_sub('minute', nem_hour, settlement_date) AS age_minutes
FROM spot_prices p
ASOF LEFT JOIN (FROM hourly_weather WHERE temperature_2m IS NOT NULL) w
    ON w.region = p.region AND settlement_date >= nem_hour
