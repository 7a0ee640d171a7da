WITH $incoming_cells, $real_dates,
limits(column_name, longest) AS (
    VALUES ('username', 50), ('name', 50), ('email', 100), ('full_name', 100), ('description', 255)
), judged AS (
    SELECT *,
           CASE WHEN length(text) > longest THEN 'too_long'
                WHEN column_name = 'amount' AND NOT regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?')
                THEN 'bad_number'
                WHEN column_name = 'amount'
                     AND regexp_matches(text, '^[+-]?0*([1-9][0-9]{10}|9{10}[.]99[5-9])')
                THEN 'out_of_range'
                WHEN column_name IN ('registration_date', 'last_login', 'created_at', 'transaction_date')
                     AND text <> 'DEFAULT' AND moment IS NULL THEN 'bad_date'
                WHEN column_name = 'is_active' AND text NOT IN ('TRUE', 'FALSE', 'DEFAULT')
                THEN 'bad_flag' END AS rule
    FROM cells LEFT JOIN limits USING (column_name) LEFT JOIN real_dates USING (text)
)
SELECT table_name, row_id, rule, column_name,
       column_name || CASE rule WHEN 'too_long' THEN ' has over ' || longest || ' characters'
                                WHEN 'bad_number' THEN ' is no number'
                                WHEN 'out_of_range' THEN ' is out of range'
                                WHEN 'bad_date' THEN ' is no real date'
                                ELSE ' must be TRUE or FALSE' END AS message
FROM judged WHERE rule IS NOT NULL
