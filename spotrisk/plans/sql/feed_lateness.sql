SELECT region, count(*) AS messages, count(*) FILTER (feed_id > first_id) AS resent,
       count(*) FILTER (settlement_date < newest) AS out_of_order, count(*) FILTER (delay > 3600) AS over_one_hour,
       max(delay) AS max_delay_seconds, avg(delay) AS mean_delay_seconds
FROM (
    SELECT *, floor((epoch_us(received_at) - epoch_us(settlement_date)) / 1e6)::BIGINT AS delay,
           min(feed_id) OVER (PARTITION BY region, settlement_date) AS first_id,
           max(settlement_date) OVER (PARTITION BY region ORDER BY feed_id) AS newest
    FROM ({keyed_messages})
)
GROUP BY region
