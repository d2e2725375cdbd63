WITH seen AS $interactions, shown AS $model_lists, offered AS (
    SELECT unnest(['hybrid', 'popular']) AS contender, item_id,
        (SELECT count(*) FROM seen WHERE seen.item_id = titles.item_id) AS audience
    FROM titles
), exposures AS (
    SELECT contender AS model, audience, count(user_id) AS exposure,
        row_number() OVER (PARTITION BY contender ORDER BY count(user_id)) AS place
    FROM offered LEFT JOIN shown USING (contender, item_id)
    GROUP BY contender, item_id, audience
)
SELECT model, count(*) FILTER (exposure > 0) AS n_recommended,
    n_recommended / max(place) AS coverage,
    (2 * sum(place * exposure) / nullif(sum(exposure), 0) - max(place) - 1) / max(place) AS gini,
    sum(exposure * audience) / nullif(sum(exposure), 0) AS mean_audience
FROM (SELECT unnest(['hybrid', 'popular']) AS model) LEFT JOIN exposures USING (model)
GROUP BY model
