SELECT region, settlement_date, rrp, rrp_prev_interval, rrp_rolling_1hr, is_spike FROM ({feed_features})
