SELECT * EXCLUDE (line_text, reason), count(reason) OVER (PARTITION BY file_id) = 0 AS file_ok
FROM ({checked_price_lines})
QUALIFY reason IS NULL
