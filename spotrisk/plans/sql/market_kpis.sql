SELECT avg(rrp) AS avg_price, max(rrp) AS max_price, count(*) FILTER (rrp > 300) AS spike_count,
       count(*) AS total_intervals
FROM spot_prices
