WITH RECURSIVE seen AS $interactions, placed AS $franchise_watch_order, ancestry AS (
    SELECT item_id, prequel_id AS ancestor FROM titles JOIN placed USING (item_id) WHERE circular
    UNION
    SELECT a.item_id, t.prequel_id FROM ancestry a JOIN titles t ON t.item_id = a.ancestor
), circles AS (
    SELECT item_id, min(ancestor) AS circle
    FROM ancestry
    WHERE ancestor IN (SELECT item_id FROM ancestry WHERE item_id = ancestor)
    GROUP BY item_id
), offers AS (
    SELECT user_id, t.item_id, prequel_id, released_on, ts
    FROM viewers JOIN seen USING (user_id) JOIN titles t ON prequel_id = seen.item_id
), chosen AS (
    SELECT user_id, item_id, prequel_id, max(ts) OVER story AS last_ts
    FROM offers
        ANTI JOIN seen USING (user_id, item_id)
        JOIN placed USING (item_id)
        LEFT JOIN circles USING (item_id)
    WINDOW story AS (PARTITION BY user_id, coalesce(start_id, circle))
    QUALIFY row_number() OVER (story ORDER BY depth, released_on NULLS LAST, item_id) = 1
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY last_ts DESC NULLS LAST, item_id)::INT AS rank,
    item_id, prequel_id
FROM chosen
QUALIFY rank <= 10
