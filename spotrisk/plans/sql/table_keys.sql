SELECT 'spot_prices' AS table_name, region, settlement_date AS market_time FROM spot_prices
UNION ALL SELECT 'hourly_weather', region, nem_hour FROM hourly_weather
UNION ALL SELECT 'price_feed', region, settlement_date FROM price_feed
UNION ALL SELECT 'weather_feed', region, time_utc + INTERVAL 10 HOUR FROM weather_feed
