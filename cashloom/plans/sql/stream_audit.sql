WITH RECURSIVE $replayed_changes
SELECT * FROM logged
