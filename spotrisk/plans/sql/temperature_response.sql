SELECT (floor(temperature_2m / 5) * 5)::INT AS band_start, demand_bucket, count(*) AS interval_count,
       avg(is_spike) AS spike_rate, avg(rrp) AS avg_price
FROM ({demand_levels})
WHERE temperature_2m IS NOT NULL
GROUP BY ALL
