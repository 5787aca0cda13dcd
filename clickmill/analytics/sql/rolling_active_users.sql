WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day FROM silver_events
)
SELECT
    day AS event_date,
    count(DISTINCT user_id) FILTER (e.event_date = day) AS users_1d,
    count(DISTINCT user_id) FILTER (e.event_date > day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar LEFT JOIN silver_events e ON e.event_date BETWEEN day - 27 AND day
GROUP BY day
