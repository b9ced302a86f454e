WITH priced AS (SELECT * FROM ({feature_view}) WHERE rrp IS NOT NULL),
usual AS (SELECT region, hour_of_day, avg(rrp) AS price FROM priced WHERE is_known_outage_period = 0 GROUP BY ALL)
SELECT region, count(*) AS intervals, sum(is_spike)::BIGINT AS spike_count, avg(rrp) AS outage_price,
       avg(usual.price) AS usual_price, avg(rrp) - avg(usual.price) AS excess_price
FROM priced JOIN usual USING (region, hour_of_day)
WHERE is_known_outage_period = 1
GROUP BY ALL
