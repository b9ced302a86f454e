SELECT *, strftime(settlement_date, '%Y-%m') AS year_month FROM spot_prices
