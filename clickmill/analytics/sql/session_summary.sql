SELECT
    user_id, user_session, min(event_time) AS started_at, max(event_time) AS ended_at,
    epoch(ended_at - started_at) AS duration_seconds,
    {{event_counts}},
    count(DISTINCT product_id) AS product_count,
    first(product_id ORDER BY event_time, product_id) AS entry_product_id,
    last(product_id ORDER BY event_time, product_id) AS exit_product_id,
    sum(paid) AS revenue
FROM ({{shop_events}})
WHERE user_session <> ''
GROUP BY user_id, user_session
