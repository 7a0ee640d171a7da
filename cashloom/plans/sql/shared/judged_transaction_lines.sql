-- Incoming transactions with their typed values and a verdict per column.
parsed_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+([.][0-9]+)?')
                THEN round(try_cast(regexp_extract(amount, '[+-]?[0-9]+([.][0-9]{1,3})?')
                                    AS DECIMAL(30, 3)), 2) END AS cents,
           CASE WHEN transaction_date = 'DEFAULT' THEN received_at
                WHEN regexp_full_match(transaction_date,
                                       '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                     AND transaction_date NOT LIKE '0000%'
                THEN try_cast(transaction_date AS TIMESTAMP) END AS dated
    FROM incoming_transactions
), column_verdicts AS (
    SELECT l.*,
           coalesce(cents BETWEEN 0.01 AND 9999999999.99, false) AS amount_ok,
           c.category_id IS NOT NULL AS category_ok,
           coalesce(length(l.description), 0) <= 255 AS description_ok,
           dated IS NOT NULL AS date_ok,
           coalesce(lower(l.type) IN ('income', 'expense')
                    AND lower(l.type) = coalesce(c.type, lower(l.type)), false) AS type_ok,
           u.user_id IS NOT NULL AS user_ok
    FROM parsed_lines l
    LEFT JOIN ledger_users u ON u.user_id = l.user_id
    LEFT JOIN ledger_categories c ON c.category_id = l.category_id
), judged_lines AS (
    SELECT *, amount_ok AND category_ok AND description_ok AND date_ok AND type_ok AND user_ok AS good
    FROM column_verdicts
)
