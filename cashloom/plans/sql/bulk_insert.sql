WITH $judged_transaction_lines
SELECT statement_id, count(*) AS line_count, count(*) FILTER (NOT good) AS bad_count,
       min(line_id) FILTER (NOT good) AS first_bad_line_id, bool_and(good) AS committed,
       if(bool_and(good), sum(cents), 0)::DECIMAL(22, 2) AS inserted_amount
FROM judged_lines GROUP BY ALL
