WITH winners AS (
    SELECT * FROM title_updates
    WHERE item_id IS NOT NULL AND changed_at IS NOT NULL AND action IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT item_id, block, tags, update_id FROM winners WHERE action = 'upsert'
UNION ALL
SELECT item_id, block, tags, NULL FROM titles ANTI JOIN winners USING (item_id)
