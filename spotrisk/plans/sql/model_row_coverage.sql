SELECT region, strftime(settlement_date, '%Y-%m') AS month, count(*) AS row_count,
       count(*) - count(rrp_prev_interval) AS no_previous_price, count(*) - count(temperature_2m) AS no_temperature,
       count(rrp_prev_interval) AS live_rows, count(rrp_prev_interval + temperature_2m) AS forecast_rows
FROM ({feature_view})
GROUP BY ALL
