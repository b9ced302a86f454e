SELECT region, gap_after, resumes_at,
       date_diff('minute', time_bucket(INTERVAL 5 MINUTE, gap_after),
                 time_bucket(INTERVAL 5 MINUTE, resumes_at - INTERVAL 1 MICROSECOND)) // 5 AS missing_intervals
FROM (
    SELECT region, settlement_date AS gap_after,
           lead(settlement_date) OVER (PARTITION BY region ORDER BY settlement_date) AS resumes_at
    FROM spot_prices
)
WHERE resumes_at > gap_after + INTERVAL 5 MINUTE
