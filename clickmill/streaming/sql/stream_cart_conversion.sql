SELECT
    c.user_id, c.product_id, c.event_time AS carted_at,
    min(p.event_time) AS purchased_at, purchased_at IS NOT NULL AS converted
FROM silver_events c
LEFT JOIN (FROM silver_events WHERE event_type = 'purchase') p
    ON p.user_id = c.user_id
    AND p.product_id = c.product_id
    AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
WHERE c.event_type = 'cart'
GROUP BY 1, 2, 3
