WITH RECURSIVE $replayed_changes
SELECT * FROM logged WHERE action_type = 'DELETE'
