WITH RECURSIVE $replayed_changes
SELECT seq, op, transaction_id, outcome FROM steps JOIN states USING (transaction_id, step)
