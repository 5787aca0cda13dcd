WITH events AS ({{shop_events}}), purchases AS (
    SELECT DISTINCT user_id, product_id, event_time AS purchased_at FROM events WHERE event_type = 'purchase'
)
SELECT
    p.*, count(event_time) AS view_count, min(event_time) AS first_view_at, max(event_time) AS last_view_at,
    epoch(purchased_at - first_view_at) AS seconds_to_buy,
    first(finite_price ORDER BY event_time, finite_price DESC NULLS LAST) AS first_view_price
FROM purchases p
LEFT JOIN (FROM events WHERE event_type = 'view') v
    ON v.user_id = p.user_id
    AND v.product_id = p.product_id
    AND event_time BETWEEN purchased_at - INTERVAL 7 DAY AND purchased_at
GROUP BY 1, 2, 3
