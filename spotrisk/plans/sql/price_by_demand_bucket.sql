SELECT demand_bucket,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10,2) AS avg_price,
       interval_count
FROM (
    SELECT demand_bucket, (sum(rrp) * 100)::HUGEINT AS cents, nullif(count(rrp), 0) AS n, count(*) AS interval_count
    FROM ({demand_levels})
    GROUP BY ALL
)
ORDER BY avg_price DESC NULLS FIRST, demand_bucket
