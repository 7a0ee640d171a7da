WITH $entries, $calls,
asked AS (
    SELECT request_id, user_id, username, report_year AS year, report_month AS month
    FROM calls WHERE report = 'monthly_report' AND report_year IS NOT NULL AND report_month IS NOT NULL
), sections AS (
    SELECT request_id, 'header' AS section, user_id AS item_id, username AS label,
           coalesce(sum(earned - spent), 0) AS amount,
           coalesce(sum(earned), 0) AS total_income, coalesce(sum(spent), 0) AS total_expense
    FROM asked LEFT JOIN entries USING (user_id, year, month)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT request_id, type AS section, category_id AS item_id, name AS label,
           coalesce(sum(amount), 0) AS amount, count(amount) AS transaction_count
    FROM asked JOIN ledger_categories USING (user_id)
    LEFT JOIN entries USING (category_id, type, year, month)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT request_id, 'top' AS section, transaction_id AS item_id, name AS label, amount
    FROM asked JOIN entries USING (user_id, year, month) JOIN ledger_categories USING (category_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY amount DESC, transaction_id) <= 10
)
SELECT request_id, section, item_id,
       rank() OVER (PARTITION BY request_id, section ORDER BY amount DESC)::INT AS position,
       label, amount, transaction_count, total_income, total_expense
FROM sections
