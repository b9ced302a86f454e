SELECT region, settlement_date::DATE AS day, count(*) AS interval_count,
       count(*) FILTER (rrp > 300) AS spike_count, count(*) FILTER (rrp < 0) AS negative_count,
       min(rrp) AS min_price, max(rrp) AS max_price, avg(rrp) AS avg_price,
       first(settlement_date ORDER BY rrp DESC, settlement_date) FILTER (rrp IS NOT NULL) AS peak_at,
       sum(rrp::DECIMAL(20,2) * total_demand) / nullif(sum(total_demand) FILTER (rrp IS NOT NULL), 0)::DOUBLE
           AS weighted_price
FROM spot_prices
GROUP BY ALL
