WITH names AS (SELECT ['total_demand', 'is_peak_hour', 'rrp_prev_interval', 'rrp_rolling_1hr', 'temperature_2m'] AS listed),
observations AS (
    SELECT is_spike, unnest((SELECT listed FROM names)) AS feature,
           unnest([total_demand, is_peak_hour, rrp_prev_interval, rrp_rolling_1hr, temperature_2m]::DOUBLE[]) AS x
    FROM ({live_rows})
    WHERE NOT is_train
),
-- The rank-sum form of the AUC, with tied values sharing their mean rank.
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM observations
    WHERE x IS NOT NULL
    WINDOW ascending AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) FILTER (is_spike = 1) AS spikes, count(*) FILTER (is_spike = 0) AS non_spikes,
       (sum(mid_rank * is_spike) - spikes * (spikes + 1) / 2) / nullif(spikes * non_spikes, 0) AS auc
FROM (SELECT unnest(listed) AS feature FROM names) wanted LEFT JOIN ranked USING (feature)
GROUP BY feature
