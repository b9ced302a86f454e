WITH degrees AS (
    SELECT region, temperature_2m AS t, total_demand::DOUBLE AS y,
           greatest(18 - t, 0)::DOUBLE AS h, greatest(t - 18, 0)::DOUBLE AS c
    FROM ({feature_view})
    WHERE temperature_2m IS NOT NULL AND total_demand IS NOT NULL
),
-- No row has both heating and cooling degrees, so each slope follows from the intercept.
fits AS (
    SELECT region,
           CASE WHEN count(DISTINCT t) >= 3 AND min(t) < 18 AND max(t) > 18 THEN
               (sum(y) - sum(h) * sum(h * y) / sum(h * h) - sum(c) * sum(c * y) / sum(c * c))
               / (count(*) - sum(h) * sum(h) / sum(h * h) - sum(c) * sum(c) / sum(c * c))
           END AS base_demand,
           (sum(h * y) - base_demand * sum(h)) / sum(h * h) AS heating_slope,
           (sum(c * y) - base_demand * sum(c)) / sum(c * c) AS cooling_slope
    FROM degrees
    GROUP BY region
)
SELECT region, count(*) AS row_count, base_demand, heating_slope, cooling_slope,
       1 - avg(pow(y - base_demand - heating_slope * h - cooling_slope * c, 2)) / nullif(var_pop(y), 0) AS r_squared
FROM degrees JOIN fits USING (region)
GROUP BY ALL
