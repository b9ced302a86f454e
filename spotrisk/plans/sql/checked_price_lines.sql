WITH split AS (
    SELECT *, '("(?:[^"]|"")*"|[^",\r\n]*)' AS field,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', field || ',', 1)] AS fields
    FROM price_csv_lines
    WHERE line_no <> 1
),
typed AS (
    SELECT *, replace(fields[2], '/', '-') AS written_date, try_cast(written_date AS TIMESTAMP) AS stamp,
           [if(regexp_full_match(f, '[+-]?\d+(\.\d+)?'), try_cast(f AS DECIMAL(38,2)), NULL) FOR f IN fields] AS numbers
    FROM split
)
SELECT file_id, line_no, line_text, fields[1] AS region, stamp AS settlement_date,
       try_cast(numbers[3] AS DECIMAL(10,2)) AS total_demand, try_cast(numbers[4] AS DECIMAL(10,2)) AS rrp,
       fields[5] AS period_type,
       CASE WHEN NOT regexp_full_match(line_text || ',', '(' || field || ',){5}') THEN 'bad_record'
            WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_key'
            WHEN NOT regexp_matches(fields[2], '^\d{4}(-\d\d-|/\d\d/)') OR year(stamp) < 1
                 OR strftime(stamp, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM written_date THEN 'bad_date'
            WHEN (fields[3] IS NULL) <> (total_demand IS NULL) OR (fields[4] IS NULL) <> (rrp IS NULL) THEN 'bad_number'
       END AS reason
FROM typed
