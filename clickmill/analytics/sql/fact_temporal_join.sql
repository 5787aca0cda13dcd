SELECT
    e.user_id, e.product_id, e.event_time, e.event_type, e.price AS price_at_event,
    v.product_sk, v.valid_from, v.price AS version_price
FROM silver_events e LEFT JOIN gold_products v ON {{covers}}
