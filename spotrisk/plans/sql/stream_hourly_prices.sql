SELECT region, time_bucket(INTERVAL 1 HOUR, settlement_date) AS hour_start, count(*) AS interval_count,
       count(*) FILTER (rrp > 300) AS spike_count, avg(rrp) AS avg_price, max(rrp) AS max_price,
       avg(total_demand) AS avg_demand
FROM ({first_messages})
GROUP BY ALL
