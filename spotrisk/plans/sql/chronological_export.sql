SELECT row_number() OVER (ORDER BY settlement_date, region) - 1 AS position, * FROM ({prices_with_temperature})
