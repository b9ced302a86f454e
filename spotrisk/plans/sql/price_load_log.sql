WITH files AS (
    SELECT file_id, file_id NOT IN (SELECT file_id FROM ({price_csv_rejects})) AS is_ok,
           count(*) FILTER (line_no <> 1) AS data_lines, count(added.region) AS inserted
    FROM price_csv_lines LEFT JOIN ({inserted_price_lines}) added USING (file_id, line_no)
    GROUP BY file_id
)
SELECT file_id, if(is_ok, 'loaded', 'rejected') AS status, data_lines, inserted,
       if(is_ok, data_lines - inserted, 0) AS skipped,
       ((SELECT count(*) FROM spot_prices) + sum(inserted) OVER (ORDER BY file_id))::BIGINT AS table_rows
FROM files
