SELECT day,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10,2) AS avg_price,
       extreme_spikes
FROM (
    SELECT settlement_date::DATE AS day, (sum(rrp) * 100)::HUGEINT AS cents, nullif(count(rrp), 0) AS n,
           count(*) FILTER (rrp > 1000) AS extreme_spikes
    FROM spot_prices
    WHERE dayname(settlement_date) = 'Thursday'
    GROUP BY ALL
)
ORDER BY avg_price DESC NULLS FIRST, day
LIMIT 10
