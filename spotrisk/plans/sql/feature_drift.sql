WITH observations AS (
    SELECT settlement_date < TIMESTAMP '2026-05-01' AS is_train,
           unnest(['total_demand', 'rrp', 'temperature_2m']) AS feature, unnest([total_demand, rrp, temperature_2m]) AS x
    FROM ({feature_view})
),
shares AS (
    SELECT *,
           count(x) FILTER (is_train) OVER below / nullif(count(x) FILTER (is_train) OVER whole, 0)
           - count(x) FILTER (NOT is_train) OVER below / nullif(count(x) FILTER (NOT is_train) OVER whole, 0) AS gap
    FROM observations
    WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(x) FILTER (is_train) AS train_values, count(x) FILTER (NOT is_train) AS test_values,
       avg(x) FILTER (is_train) AS train_mean, avg(x) FILTER (NOT is_train) AS test_mean, max(abs(gap)) AS ks_distance
FROM unnest(['total_demand', 'rrp', 'temperature_2m']) names(feature) LEFT JOIN shares USING (feature)
GROUP BY feature
