WITH RECURSIVE $replayed_changes
SELECT * FROM changed_transactions
