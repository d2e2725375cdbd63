WITH spelled AS (
    SELECT 'tag' AS field, unnest(list_distinct(tags)) AS spelling FROM titles
    UNION ALL
    SELECT 'block', block FROM titles WHERE block IS NOT NULL
)
SELECT field, spelling, count(*) AS n_titles,
    first(spelling) OVER (
        PARTITION BY field,
            lower(nfc_normalize(regexp_replace(spelling, '^[\s\p{Z}]+|[\s\p{Z}]+\z', '', 'g')))
        ORDER BY count(*) DESC, spelling
    ) AS usual
FROM spelled
GROUP BY field, spelling
QUALIFY spelling <> usual
