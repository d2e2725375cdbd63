WITH catalogue AS (SELECT item_id, '' AS block, tags FROM titles)
SELECT * FROM $tag_overlaps WHERE sim >= 500000
