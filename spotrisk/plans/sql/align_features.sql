WITH usable AS (
    SELECT *, ['day_type_' || day_type, 'season_' || season] AS own FROM ({live_rows}) WHERE temperature_2m IS NOT NULL
),
layouts AS (
    SELECT region, list_sort(list_distinct(flatten(list(DISTINCT own)))) AS indicators
    FROM usable
    WHERE is_train
    GROUP BY region
)
SELECT region, settlement_date, indicators,
       [total_demand::DOUBLE, hour_of_day, month_num, is_peak_hour, is_known_outage_period, temperature_2m,
        is_temp_extreme] || [list_contains(own, name)::DOUBLE FOR name IN indicators] AS features
FROM usable JOIN layouts USING (region)
WHERE NOT is_train
