WITH cohorts AS (
    SELECT
        user_id, date_trunc('week', first_event_date)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM gold_users
), activity AS (
    SELECT *, ((date_trunc('week', event_date)::DATE - cohort_week) / 7)::INT AS week_no
    FROM ({{shop_facts}}) JOIN cohorts USING (user_id)
)
SELECT
    cohort_week, week_no, cohort_size, count(DISTINCT user_id) AS active_users,
    active_users / cohort_size AS retention, sum(paid) AS revenue,
    sum(sum(paid)) OVER (PARTITION BY cohort_week ORDER BY week_no) / cohort_size AS value_per_user
FROM activity
WHERE week_no >= 0
GROUP BY cohort_week, week_no, cohort_size
