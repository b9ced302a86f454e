SELECT *
FROM ({read_price_csv}) staged ANTI JOIN spot_prices USING (region, settlement_date)
WHERE file_ok
QUALIFY row_number() OVER (PARTITION BY region, settlement_date ORDER BY file_id, line_no) = 1
