SELECT region, settlement_date, rrp, temperature_2m, is_temp_extreme FROM ({feed_features})
