SELECT *, settlement_date < TIMESTAMP '2026-05-01' AS is_train
FROM ({feature_view})
WHERE rrp_prev_interval IS NOT NULL
