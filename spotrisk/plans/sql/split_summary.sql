SELECT feature_set, if(is_train, 'train', 'test') AS split, count(*) AS row_count,
       min(settlement_date) AS first_ts, max(settlement_date) AS last_ts, avg(is_spike) AS spike_rate
FROM (SELECT *, unnest(['live', 'forecast']) AS feature_set FROM ({live_rows}))
WHERE feature_set = 'live' OR temperature_2m IS NOT NULL
GROUP BY ALL
