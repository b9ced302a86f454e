WITH prices AS ({stream_price_ingest}), weather AS ({stream_weather_upsert}), fresh AS ({feature_columns})
SELECT region, settlement_date, if(old.region IS NULL, 'inserted', 'updated') AS outcome,
       fresh.rrp, fresh.rrp_prev_interval, fresh.rrp_rolling_1hr, fresh.temperature_2m
FROM fresh LEFT JOIN ({feature_view}) old USING (region, settlement_date)
WHERE old.region IS NULL
   OR old.rrp_prev_interval IS DISTINCT FROM fresh.rrp_prev_interval
   OR old.rrp_rolling_1hr IS DISTINCT FROM fresh.rrp_rolling_1hr
   OR old.temperature_2m IS DISTINCT FROM fresh.temperature_2m
