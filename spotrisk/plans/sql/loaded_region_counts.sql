WITH prices AS ({price_load}), weather AS ({weather_load})
SELECT region, count(*) AS price_rows, count(*) FILTER (is_new) AS new_rows, sum(is_spike)::BIGINT AS spike_count,
       count(temperature_2m) AS rows_with_weather,
       count(rrp_prev_interval) FILTER (settlement_date < TIMESTAMP '2026-05-01') AS train_rows,
       count(rrp_prev_interval) FILTER (settlement_date >= TIMESTAMP '2026-05-01') AS test_rows,
       max(settlement_date) FILTER (rrp_prev_interval IS NOT NULL) AS latest_ts
FROM ({feature_columns}) features JOIN prices USING (region, settlement_date)
GROUP BY region
