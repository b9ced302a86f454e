WITH training AS (
    SELECT *, list_sort(list(DISTINCT day_type) OVER ()) AS day_types, list_sort(list(DISTINCT season) OVER ()) AS seasons
    FROM ({live_rows})
    WHERE is_train
)
SELECT region, settlement_date, is_spike,
       [total_demand, hour_of_day, month_num, is_peak_hour, rrp_prev_interval, rrp_rolling_1hr,
        is_known_outage_period]::DOUBLE[]
       || [(seen = day_type)::DOUBLE FOR seen IN day_types]
       || [(seen = season)::DOUBLE FOR seen IN seasons] AS features
FROM training
