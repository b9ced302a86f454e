SELECT region, count(*) AS row_count,
       nullif(corr(total_demand, rrp), 'NaN'::DOUBLE) AS demand_price,
       nullif(corr(temperature_2m, rrp), 'NaN'::DOUBLE) AS temperature_price,
       nullif(corr(temperature_2m, total_demand), 'NaN'::DOUBLE) AS temperature_demand
FROM ({feature_view})
GROUP BY region
