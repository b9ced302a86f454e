SELECT coalesce(s, 'all') AS season, coalesce(d, 'all') AS day_type, coalesce(p, 'all') AS day_part,
       count(*) AS interval_count, count(*) FILTER (rrp > 300) / count(*) AS spike_rate,
       count(*) FILTER (rrp < 0) / count(*) AS negative_rate, avg(rrp) AS avg_price
FROM (SELECT season AS s, day_type AS d, if(is_peak_hour = 1, 'peak', 'off_peak') AS p, rrp FROM ({feature_view}))
GROUP BY CUBE (s, d, p)
HAVING count(*) > 0
