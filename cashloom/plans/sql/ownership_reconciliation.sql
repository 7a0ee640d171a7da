WITH $entries,
placed AS (
    SELECT e.user_id AS booker, own.user_id AS owner, net,
           if(own.type = 'income', amount, -amount) AS by_category
    FROM entries e JOIN ledger_categories own USING (category_id)
)
SELECT user_id,
       (SELECT coalesce(sum(net), 0) FROM placed WHERE booker = user_id) AS booked_net,
       (SELECT coalesce(sum(net), 0) FROM placed WHERE booker = user_id AND owner <> booker) AS booked_elsewhere,
       (SELECT coalesce(sum(net), 0) FROM placed WHERE owner = user_id AND owner <> booker) AS booked_by_others,
       (SELECT coalesce(sum(by_category - net), 0) FROM placed WHERE owner = user_id) AS type_drift,
       (SELECT coalesce(sum(by_category), 0) FROM placed WHERE owner = user_id) AS category_net
FROM ledger_users
