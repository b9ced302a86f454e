SELECT region, settlement_date, total_demand, rrp, rrp_prev_interval, rrp_rolling_1hr,
       settlement_date = TIMESTAMP '2025-06-26 20:00:00' AS is_match
FROM ({feature_view})
WHERE is_match OR rrp_prev_interval IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region ORDER BY is_match DESC, settlement_date DESC) = 1
