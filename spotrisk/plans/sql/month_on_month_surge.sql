WITH monthly AS (
    SELECT region, date_trunc('month', settlement_date) AS first_day, avg(rrp) AS price FROM spot_prices GROUP BY ALL
)
SELECT this.region, strftime(this.first_day, '%Y-%m') AS month, this.price AS avg_price,
       earlier.price AS previous_avg_price,
       100 * (this.price - earlier.price) / nullif(abs(earlier.price), 0) AS change_pct
FROM monthly this
LEFT JOIN monthly earlier ON earlier.region = this.region AND earlier.first_day + INTERVAL 1 MONTH = this.first_day
