WITH $entries, $calls
SELECT request_id, r.user_id, own.category_id, name AS category_name, own.type AS category_type,
       coalesce(sum(amount), 0) AS total_amount, count(amount) AS transaction_count
FROM calls r
JOIN ledger_categories own ON own.user_id = r.user_id AND r.type IN ('both', own.type)
LEFT JOIN entries e ON e.category_id = own.category_id AND r.type IN ('both', e.type)
                   AND transaction_date BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP
WHERE report = 'category_totals' AND coalesce(start_date <= end_date, true)
GROUP BY ALL
