SELECT month,
       ((sign(price) * ((2 * abs(price) + prices) // (2 * prices)))::BIGINT * 0.01)::DECIMAL(10,2) AS avg_price,
       (sign(demand) * ((2 * abs(demand) + 100 * demands) // (200 * demands)))::DECIMAL(10,0) AS avg_demand,
       spike_count, negative_count
FROM (
    SELECT strftime(settlement_date, '%Y-%m') AS month,
           (sum(rrp) * 100)::HUGEINT AS price, nullif(count(rrp), 0) AS prices,
           (sum(total_demand) * 100)::HUGEINT AS demand, nullif(count(total_demand), 0) AS demands,
           count(*) FILTER (rrp > 300) AS spike_count, count(*) FILTER (rrp < 0) AS negative_count
    FROM spot_prices
    GROUP BY ALL
)
ORDER BY month
