WITH prices AS (FROM spot_prices), weather AS (FROM hourly_weather)
{feature_columns}
