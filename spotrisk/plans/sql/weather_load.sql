SELECT * FROM ({weather_versions})
QUALIFY row_number() OVER (PARTITION BY region, nem_hour ORDER BY response_id DESC NULLS LAST) = 1
