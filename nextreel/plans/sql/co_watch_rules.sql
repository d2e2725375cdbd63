WITH seen AS $interactions, people AS (
    SELECT count(DISTINCT user_id) AS n, greatest(10, n / 500) AS needed FROM seen
), singles AS (
    SELECT [item_id] AS members, count(*) AS n_users FROM seen GROUP BY item_id
), held_pairs AS (
    SELECT user_id, x.item_id AS a, y.item_id AS b
    FROM seen x JOIN seen y USING (user_id)
    WHERE a < b
    QUALIFY count(*) OVER (PARTITION BY a, b) >= (SELECT needed FROM people)
), frequent AS (
    SELECT [a, b] AS members, count(*) AS n_users FROM held_pairs GROUP BY a, b
    UNION ALL
    SELECT [a, x.b, y.b], count(*)
    FROM held_pairs x JOIN held_pairs y USING (user_id, a)
    WHERE x.b < y.b
    GROUP BY a, x.b, y.b
    HAVING count(*) >= (SELECT needed FROM people)
), rules AS (
    SELECT list_filter(members, lambda id: id <> item_id) AS watched, item_id, n_users
    FROM (SELECT *, unnest(members) AS item_id FROM frequent)
)
SELECT watched, item_id, rules.n_users, rules.n_users / premise.n_users AS confidence,
    confidence / (singles.n_users / (SELECT n FROM people)) AS lift
FROM rules
JOIN (FROM singles UNION ALL FROM frequent) premise ON premise.members = watched
JOIN singles ON singles.members = [item_id]
WHERE confidence >= 0.25
