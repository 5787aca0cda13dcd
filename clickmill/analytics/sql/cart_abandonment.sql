WITH events AS ({{shop_events}}), interests AS (
    SELECT *, max(event_time) FILTER (event_type = 'cart') OVER (PARTITION BY user_id, product_id) AS carted_at
    FROM events
), carts AS (
    SELECT
        user_id, product_id, carted_at,
        max(finite_price) FILTER (event_type = 'cart' AND event_time = carted_at) AS cart_price,
        count(*) FILTER (event_type = 'view' AND event_time > carted_at) AS later_views
    FROM interests
    WHERE carted_at <= (SELECT max(event_time) - INTERVAL 24 HOUR FROM events)
    GROUP BY 1, 2, 3
    HAVING count(*) FILTER (event_type IN ('purchase', 'remove_from_cart') AND event_time >= carted_at) = 0
), prices AS (
    SELECT product_id, last(price ORDER BY event_time, price) AS latest_price
    FROM events
    WHERE isfinite(price)
    GROUP BY product_id
)
FROM carts LEFT JOIN prices USING (product_id)
