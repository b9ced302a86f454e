WITH priced AS (
    SELECT *, greatest(rrp - 300, 0) AS excess,
           sum(greatest(rrp - 300, 0)) OVER (PARTITION BY region, settlement_date::DATE) AS day_excess
    FROM spot_prices
    WHERE rrp IS NOT NULL
)
SELECT region, strftime(settlement_date, '%Y-Q') || quarter(settlement_date) AS quarter, count(*) AS price_count,
       avg(least(rrp, 300)) AS capped_price, avg(excess) AS cap_payout,
       max(day_excess) / nullif(sum(excess), 0) AS worst_day_share
FROM priced
GROUP BY ALL
