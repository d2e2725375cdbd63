WITH per_user AS (
    SELECT variant, count(*) AS shown,
        count(*) FILTER (EXISTS (
            SELECT 1 FROM $valid_feedback f
            WHERE f.user_id = i.user_id AND f.item_id = i.item_id
                AND ts >= shown_at AND ts < shown_at + INTERVAL 24 HOUR
        )) AS taken
    FROM $signed_in_impressions i
    WHERE variant IS NOT NULL
    GROUP BY variant, user_id
), variants AS (
    SELECT variant, count(*) AS n_users, sum(shown)::BIGINT AS n_shown,
        sum(taken)::BIGINT AS n_taken, avg(taken / shown) AS mean_rate,
        stddev_samp(taken / shown) / sqrt(count(*)) AS std_error
    FROM per_user
    GROUP BY variant
)
SELECT *, mean_rate / (SELECT nullif(mean_rate, 0) FROM variants WHERE variant = 'control') AS lift
FROM variants
