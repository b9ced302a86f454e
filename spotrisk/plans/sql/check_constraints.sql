WITH keys AS ({table_keys}),
breaches AS (
    SELECT table_name, 'region_not_null' AS rule FROM keys WHERE region IS NULL
    UNION ALL
    SELECT table_name, 'time_not_null' FROM keys WHERE market_time IS NULL
    UNION ALL
    SELECT table_name, 'key_unique' FROM keys WHERE region IS NOT NULL AND market_time IS NOT NULL
    GROUP BY table_name, region, market_time HAVING count(*) > 1
),
checks AS (
    SELECT table_name, unnest(['region_not_null', 'time_not_null', 'key_unique']) AS rule
    FROM unnest(['spot_prices', 'hourly_weather', 'price_feed', 'weather_feed']) names(table_name)
)
SELECT table_name, rule, count(breaches.rule) AS violations
FROM checks LEFT JOIN breaches USING (table_name, rule)
GROUP BY ALL
