SELECT region, settlement_date, total_demand, rrp, temperature_2m FROM ({feature_view})
