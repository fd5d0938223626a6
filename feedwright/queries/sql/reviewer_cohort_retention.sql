WITH activity AS (
    SELECT user_id, date_trunc('month', written_day)::DATE AS month,
        min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM reviews
    WHERE written_day IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM activity
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM activity GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, month, cohort_users
