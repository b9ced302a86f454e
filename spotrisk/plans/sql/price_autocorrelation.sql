WITH later AS (SELECT region, settlement_date, rrp, unnest([5, 30, 60, 1440]) AS lag_minutes FROM spot_prices)
SELECT later.region, lag_minutes, count(later.rrp + earlier.rrp) AS pairs,
       nullif(corr(later.rrp, earlier.rrp), 'NaN'::DOUBLE) AS correlation
FROM later
LEFT JOIN spot_prices earlier
    ON earlier.region = later.region AND earlier.settlement_date = later.settlement_date - to_minutes(lag_minutes)
GROUP BY ALL
