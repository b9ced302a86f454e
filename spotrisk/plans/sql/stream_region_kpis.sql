SELECT region, count(*) AS total_intervals, count(*) FILTER (rrp > 300) AS spike_count, avg(rrp) AS avg_price,
       max(rrp) AS max_price, max(settlement_date) AS latest_ts, last(rrp ORDER BY settlement_date) AS latest_rrp
FROM ({stream_price_ingest})
GROUP BY region
