SELECT DISTINCT * FROM price_feed WHERE region IS NOT NULL AND settlement_date IS NOT NULL
