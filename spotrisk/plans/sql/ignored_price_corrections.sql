WITH latest AS (
    SELECT *, count(*) OVER same_interval AS messages
    FROM ({keyed_messages})
    WINDOW same_interval AS (PARTITION BY region, settlement_date)
    QUALIFY feed_id = max(feed_id) FILTER (rrp IS NOT NULL) OVER same_interval
)
SELECT region, settlement_date, kept.rrp AS kept_rrp, latest.rrp AS latest_rrp, latest.feed_id AS latest_feed_id,
       messages, coalesce(kept.rrp > 300, false) <> (latest.rrp > 300) AS label_flips
FROM latest JOIN ({stream_price_ingest}) kept USING (region, settlement_date)
WHERE kept.rrp IS DISTINCT FROM latest.rrp
