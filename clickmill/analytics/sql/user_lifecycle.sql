WITH active AS (
    SELECT user_id, date_trunc('week', event_date)::DATE AS week FROM silver_events
    UNION
    SELECT user_id, date_trunc('week', event_date)::DATE FROM gold_facts
), users AS (
    SELECT list(week) AS weeks, least(min(week), date_trunc('week', min(first_event_date))::DATE) AS first_week
    FROM active LEFT JOIN gold_users USING (user_id)
    GROUP BY user_id
), calendar AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM active
)
SELECT
    week_start,
    count(*) FILTER (is_active) AS active_users,
    count(*) FILTER (is_active AND first_week = week_start) AS new_users,
    count(*) FILTER (is_active AND was_active) AS retained_users,
    count(*) FILTER (is_active AND NOT was_active AND first_week < week_start) AS returning_users,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_users
FROM (
    SELECT *, list_contains(weeks, week_start) AS is_active, list_contains(weeks, week_start - 7) AS was_active
    FROM calendar, users
)
GROUP BY week_start
