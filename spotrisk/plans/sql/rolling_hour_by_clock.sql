SELECT region, settlement_date, count(rrp) OVER clock_hour AS prices_in_hour, avg(rrp) OVER clock_hour AS rrp_clock_1hr,
       min(settlement_date) OVER twelve_rows <= settlement_date - INTERVAL 1 HOUR AS reaches_further
FROM spot_prices
WINDOW clock_hour AS (PARTITION BY region ORDER BY epoch_us(settlement_date) RANGE 3599999999 PRECEDING),
       twelve_rows AS (PARTITION BY region ORDER BY settlement_date ROWS 11 PRECEDING)
