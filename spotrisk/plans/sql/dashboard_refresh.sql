SELECT region, 'kpi' AS panel, unnest(['avg_price', 'max_price', 'spike_count', 'total_intervals']) AS item,
       unnest([avg(rrp), max(rrp), count(*) FILTER (rrp > 300), count(*)]::DOUBLE[]) AS figure, false AS is_peak
FROM spot_prices
GROUP BY region
UNION ALL
SELECT region, 'monthly', strftime(settlement_date, '%Y-%m') AS item, avg(rrp), false
FROM spot_prices
WHERE item <> '2026-07'
GROUP BY region, item
UNION ALL
SELECT region, 'hourly', strftime(settlement_date, '%H') AS item, avg(rrp), item BETWEEN '17' AND '20'
FROM spot_prices
GROUP BY region, item
