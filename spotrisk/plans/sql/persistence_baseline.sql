SELECT region,
       count(*) FILTER (is_spike = 0 AND rrp_prev_interval <= 300) AS tn,
       count(*) FILTER (is_spike = 0 AND rrp_prev_interval > 300) AS fp,
       count(*) FILTER (is_spike = 1 AND rrp_prev_interval <= 300) AS fn,
       count(*) FILTER (is_spike = 1 AND rrp_prev_interval > 300) AS tp,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall, fn / greatest(fn + tn, 1) AS onset_rate
FROM ({live_rows})
WHERE NOT is_train
GROUP BY region
