-- Every category's all-time total, and how many of its owner's same-type categories beat it.
category_sums AS (
    SELECT own.user_id, own.type AS category_type, category_id, name AS category_name,
           sum(amount) AS total_amount
    FROM ledger_categories own LEFT JOIN ledger_transactions USING (category_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, (SELECT 1 + count(*) FROM category_sums other
               WHERE other.user_id = own.user_id AND other.category_type = own.category_type
                 AND other.total_amount > coalesce(own.total_amount, 0))::INT AS category_rank
    FROM category_sums own
)
