-- Feature rows with their demand bucket. A row without demand falls in the top one.
SELECT *, CASE WHEN total_demand < 4500 THEN 'Low demand'
               WHEN total_demand < 6000 THEN 'Medium demand'
               ELSE 'High demand' END AS demand_bucket
FROM ({feature_view})
