WITH RECURSIVE clipping(region, clips, prices) AS (
    SELECT region, 0, list((rrp * 100)::HUGEINT) FROM spot_prices WHERE rrp IS NOT NULL GROUP BY region
    UNION ALL
    SELECT region, clips + 1, kept
    FROM (
        SELECT *, [p FOR p IN prices IF (n * p - total) * (n * p - total) <= 9 * (n * squares - total * total)] AS kept
        FROM (
            SELECT *, len(prices) AS n, list_sum(prices) AS total, list_sum([p * p FOR p IN prices]) AS squares
            FROM clipping
        )
    )
    WHERE len(kept) < n
)
SELECT region, min(len(prices)) AS kept, max(len(prices)) - min(len(prices)) AS removed, max(clips) AS rounds,
       list_avg(arg_max(prices, clips)) / 100 AS baseline_price,
       list_stddev_pop(arg_max(prices, clips)) / 100 AS baseline_stddev
FROM clipping
GROUP BY region
