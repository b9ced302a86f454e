SELECT hour(settlement_date)::INT AS hour_of_day, avg(rrp) AS rrp, hour_of_day IN (17, 18, 19, 20) AS is_peak
FROM spot_prices
GROUP BY hour_of_day
ORDER BY hour_of_day
