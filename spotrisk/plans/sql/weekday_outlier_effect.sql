SELECT dayname(day) AS weekday, count(DISTINCT (region, day)) AS region_days,
       count(DISTINCT (region, day)) FILTER (is_extreme) AS extreme_days,
       avg(rrp) AS avg_price, avg(rrp) FILTER (NOT is_extreme) AS ordinary_avg_price
FROM (
    SELECT region, rrp, settlement_date::DATE AS day,
           max(rrp) OVER (PARTITION BY region, settlement_date::DATE) > 1000 AS is_extreme
    FROM spot_prices
)
GROUP BY ALL
