-- Evenly mixed hybrid lists from the table seen.
WITH weights AS (SELECT 50 AS alpha_percent)
SELECT user_id, rank, item_id, score, source FROM $weighted_lists
