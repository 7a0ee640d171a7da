WITH RECURSIVE ties AS (
    SELECT uses.user_id AS one, own.user_id AS other
    FROM (SELECT user_id, category_id FROM ledger_transactions
          UNION SELECT user_id, parent_category_id FROM ledger_categories) uses
    JOIN ledger_categories own USING (category_id)
    WHERE uses.user_id <> own.user_id
      AND uses.user_id IN (SELECT user_id FROM ledger_users)
      AND own.user_id IN (SELECT user_id FROM ledger_users)
), links AS MATERIALIZED (
    FROM (SELECT one, other FROM ties UNION SELECT other, one FROM ties)
), reached AS (
    SELECT user_id, user_id AS member FROM ledger_users
    UNION
    SELECT user_id, other FROM reached JOIN links ON one = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE one = user_id) AS direct_links
FROM reached GROUP BY user_id
