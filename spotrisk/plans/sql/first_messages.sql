SELECT * FROM ({keyed_messages}) QUALIFY feed_id = min(feed_id) OVER (PARTITION BY region, settlement_date)
