SELECT * REPLACE (if(matched, 5500.00, amount) AS amount,
                  if(matched AND amount <> 5500, TIMESTAMP '2025-07-17', updated_at) AS updated_at),
       if(matched, marked.amount, NULL) AS old_amount
FROM (SELECT *, type = 'income' AND amount >= 5000 AS matched FROM ledger_transactions) marked
