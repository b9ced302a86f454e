SELECT region, month, n AS price_count,
       prices[(5 * n + 99) // 100] AS p05, prices[(50 * n + 99) // 100] AS p50,
       prices[(95 * n + 99) // 100] AS p95, prices[(99 * n + 99) // 100] AS p99,
       list_avg([price FOR price IN prices IF price >= prices[(95 * n + 99) // 100]]) AS tail_mean
FROM (
    SELECT region, strftime(settlement_date, '%Y-%m') AS month, count(*) AS n, list(rrp ORDER BY rrp) AS prices
    FROM spot_prices
    WHERE rrp IS NOT NULL
    GROUP BY ALL
)
