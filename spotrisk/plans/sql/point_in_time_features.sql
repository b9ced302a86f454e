WITH accepted AS ({first_messages}),
histories AS (
    SELECT own.feed_id, max_by(struct_pack(rrp := known.rrp), known.settlement_date, 11) AS newest_first
    FROM accepted own
    JOIN accepted known
      ON known.region = own.region AND known.settlement_date < own.settlement_date AND known.feed_id < own.feed_id
    GROUP BY ALL
),
temperatures AS (
    SELECT feed_id, max_by(temperature_2m, reading_id) AS temperature_2m
    FROM accepted own
    JOIN weather_feed reading
      ON reading.region = own.region AND reading.received_at <= own.received_at
     AND time_utc + INTERVAL 10 HOUR = date_trunc('hour', settlement_date)
    WHERE temperature_2m IS NOT NULL
    GROUP BY ALL
)
SELECT region, settlement_date, feed_id, total_demand, rrp,
       newest_first[1].rrp AS rrp_prev_interval,
       list_avg(list_append(list_transform(newest_first, lambda known: known.rrp), rrp)) AS rrp_rolling_1hr,
       temperature_2m
FROM accepted LEFT JOIN histories USING (feed_id) LEFT JOIN temperatures USING (feed_id)
