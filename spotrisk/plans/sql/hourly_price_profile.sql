-- Means are rounded in whole cents, half away from zero, because DuckDB divides decimals as doubles.
SELECT hour_of_day,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10,2) AS avg_price,
       spike_count
FROM (
    SELECT hour(settlement_date)::INT AS hour_of_day, (sum(rrp) * 100)::HUGEINT AS cents, nullif(count(rrp), 0) AS n,
           count(*) FILTER (rrp > 300) AS spike_count
    FROM spot_prices
    GROUP BY ALL
)
ORDER BY avg_price DESC NULLS FIRST, hour_of_day
