WITH neighbours AS (
    SELECT region, settlement_date, rrp, lag(rrp) OVER series AS earlier_price,
           coalesce(earlier_price > 300 AND settlement_date <= lag(settlement_date) OVER series + INTERVAL 5 MINUTE,
                    false) AS continues
    FROM spot_prices
    WINDOW series AS (PARTITION BY region ORDER BY settlement_date)
),
spikes AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY region ORDER BY settlement_date) AS episode
    FROM neighbours
    WHERE rrp > 300
)
SELECT region, min(settlement_date) AS started_at, max(settlement_date) AS ended_at, count(*) AS intervals,
       max(rrp) AS peak_price, first(settlement_date ORDER BY rrp DESC, settlement_date) AS peak_at,
       avg(rrp) AS avg_price, first(earlier_price ORDER BY settlement_date) AS price_before
FROM spikes
GROUP BY region, episode
