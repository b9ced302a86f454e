SELECT region, settlement_date, lag(rrp) OVER earlier AS rrp_lag_1, lag(rrp, 12) OVER earlier AS rrp_lag_12,
       avg(rrp) OVER earlier AS prior_mean, max(rrp) OVER earlier AS prior_max,
       (count(*) FILTER (rrp > 300) OVER earlier)::INT AS prior_spikes
FROM spot_prices
WINDOW earlier AS (PARTITION BY region ORDER BY settlement_date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
