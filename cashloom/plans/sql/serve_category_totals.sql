WITH $entries, $calls
SELECT request_id, r.user_id, own.category_id, name AS category_name, own.type AS category_type,
       coalesce(sum(amount), 0) AS total_amount, count(amount) AS transaction_count,
       rank() OVER (PARTITION BY request_id
                    ORDER BY own.type <> 'income', total_amount DESC)::INT AS position
FROM calls r
JOIN ledger_categories own ON own.user_id = r.user_id AND r.type IN ('both', own.type)
LEFT JOIN entries e ON e.category_id = own.category_id AND r.type IN ('both', e.type)
                   AND day BETWEEN start_date AND end_date
WHERE report = 'category_totals' AND start_date <= end_date
GROUP BY request_id, r.user_id, own.category_id, name, own.type
