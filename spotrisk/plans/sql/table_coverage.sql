SELECT table_name, count(keys.table_name) AS row_count, min(market_time) AS first_ts, max(market_time) AS last_ts
FROM unnest(['spot_prices', 'hourly_weather', 'price_feed', 'weather_feed']) names(table_name)
LEFT JOIN ({table_keys}) keys USING (table_name)
GROUP BY ALL
