WITH edits AS (
    SELECT item_id, NULL AS changed_at, true AS present, block, tags FROM titles
    UNION ALL
    SELECT item_id, changed_at, action = 'upsert', block, tags
    FROM title_updates
    WHERE item_id IS NOT NULL AND changed_at IS NOT NULL AND action IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY item_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT *
    FROM edits
    WINDOW along AS (PARTITION BY item_id ORDER BY changed_at NULLS FIRST)
    QUALIFY present IS DISTINCT FROM lag(present) OVER along
        OR block IS DISTINCT FROM lag(block) OVER along
        OR tags IS DISTINCT FROM lag(tags) OVER along
)
SELECT item_id, (count_if(present) OVER along)::INT AS version, block, tags,
    changed_at AS valid_from, lead(changed_at) OVER along AS valid_to
FROM changes
WINDOW along AS (PARTITION BY item_id ORDER BY changed_at NULLS FIRST)
QUALIFY present
