WITH catalogue AS (SELECT item_id, block, tags FROM titles)
SELECT * FROM $tag_overlaps
