SELECT strftime(settlement_date, '%Y-%m') AS year_month, avg(rrp) AS rrp
FROM spot_prices
WHERE year_month <> '2026-07'
GROUP BY year_month
ORDER BY year_month
