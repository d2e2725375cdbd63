WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', make_timestamp(epoch_us(ts)))::DATE AS month
    FROM $valid_feedback
    WHERE ts IS NOT NULL
), members AS (
    SELECT user_id, date_trunc('month', make_timestamp(epoch_us(joined_at)))::DATE AS cohort
    FROM viewers
)
SELECT cohort, months.month, count(*) AS n_viewers, count(active.user_id) AS n_active,
    n_active / n_viewers AS retention
FROM members
    JOIN (SELECT DISTINCT month FROM active) months ON months.month >= cohort
    LEFT JOIN active ON active.user_id = members.user_id AND active.month = months.month
GROUP BY cohort, months.month
