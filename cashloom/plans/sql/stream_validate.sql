WITH $judged_transaction_lines
SELECT line_id, good AS accepted,
       concat_ws(',', if(amount_ok, NULL, 'amount'), if(category_ok, NULL, 'category_id'),
                 if(description_ok, NULL, 'description'), if(date_ok, NULL, 'transaction_date'),
                 if(type_ok, NULL, 'type'), if(user_ok, NULL, 'user_id')) AS failed_columns
FROM judged_lines
