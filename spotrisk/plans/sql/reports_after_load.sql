WITH loaded AS ({price_load})
SELECT report, item, avg_price, avg_demand, spike_count, negative_count, interval_count, extreme_spikes
FROM (
    WITH spot_prices AS (FROM loaded)
    SELECT 'hourly_price_profile' AS report, printf('%02d', hour_of_day) AS item, * FROM ({hourly_price_profile})
    UNION ALL BY NAME
    SELECT 'monthly_summary' AS report, month AS item, * FROM ({monthly_summary})
    UNION ALL BY NAME
    SELECT 'price_by_demand_bucket' AS report, demand_bucket AS item, * FROM ({price_by_demand_bucket})
    UNION ALL BY NAME
    SELECT 'top_days_for_weekday' AS report, day::VARCHAR AS item, * FROM ({top_days_for_weekday})
)
