-- The lists of the hybrid and of the popularity baseline from the table seen.
SELECT 'hybrid' AS contender, user_id, rank, item_id FROM $hybrid_lists
UNION ALL
SELECT 'popular', user_id, rank, item_id FROM $unseen_chart WHERE rank <= 10
