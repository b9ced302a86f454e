SELECT region, settlement_date, total_demand, rrp, period_type, false AS is_new FROM spot_prices
UNION ALL
SELECT region, settlement_date, total_demand, rrp, period_type, true FROM ({inserted_price_lines})
