SELECT region, settlement_date, total_demand, rrp, period_type, feed_id
FROM ({first_messages}) messages ANTI JOIN spot_prices USING (region, settlement_date)
