WITH spikes AS (
    SELECT *, coalesce(settlement_date > lag(settlement_date) OVER (PARTITION BY region ORDER BY settlement_date)
                                         + INTERVAL 30 MINUTE, true) AS opens
    FROM ({first_messages})
    WHERE rrp > 300
)
SELECT region, min(settlement_date) AS opened_at, max(settlement_date) AS last_spike_at, count(*) AS spike_count,
       max(rrp) AS peak_price
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY region ORDER BY settlement_date) AS alert FROM spikes)
GROUP BY region, alert
