SELECT DISTINCT * REPLACE (shown_at AT TIME ZONE 'UTC' AS shown_at)
FROM impressions
WHERE user_id IS NOT NULL
