SELECT p.region, p.settlement_date, day_ago.rrp AS rrp_day_ago, day_ago.total_demand AS demand_day_ago,
       week_ago.rrp AS rrp_week_ago, w.temperature_2m AS temperature_day_ago,
       avg(p.rrp) OVER (PARTITION BY p.region ORDER BY epoch_us(p.settlement_date)
                        RANGE BETWEEN 172799999999 PRECEDING AND 86400000000 PRECEDING) AS prior_day_mean
FROM spot_prices p
LEFT JOIN spot_prices day_ago
    ON day_ago.region = p.region AND day_ago.settlement_date = p.settlement_date - INTERVAL 24 HOUR
LEFT JOIN spot_prices week_ago
    ON week_ago.region = p.region AND week_ago.settlement_date = p.settlement_date - INTERVAL 168 HOUR
LEFT JOIN hourly_weather w
    ON w.region = p.region AND w.nem_hour = time_bucket(INTERVAL 1 HOUR, p.settlement_date - INTERVAL 24 HOUR)
