SELECT region, settlement_date, total_demand, rrp, rrp_prev_interval, rrp_rolling_1hr
FROM ({feature_view})
WHERE rrp_prev_interval IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region ORDER BY settlement_date DESC) = 1
