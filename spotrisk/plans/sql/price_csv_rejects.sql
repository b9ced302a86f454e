SELECT file_id, line_no, line_text, reason FROM ({checked_price_lines}) WHERE reason IS NOT NULL
