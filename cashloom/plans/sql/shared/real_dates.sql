-- Every text in an incoming date column that is a real date.
real_dates AS (
    SELECT text, try_cast(text AS TIMESTAMP) AS moment
    FROM (SELECT registration_date FROM incoming_users
          UNION SELECT last_login FROM incoming_users
          UNION SELECT created_at FROM incoming_categories
          UNION SELECT transaction_date FROM incoming_transactions) AS written(text)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND text NOT LIKE '0000%' AND try_cast(text AS TIMESTAMP) IS NOT NULL
)
