SELECT user_id, min(event_time)::DATE AS first_event_date, min(event_time) AS first_event_ts
FROM silver_events
GROUP BY user_id
