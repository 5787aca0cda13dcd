WITH journeys AS (
    SELECT
        min(event_time) FILTER (event_type = 'view') AS viewed_at,
        first(category_l1 ORDER BY event_time, category_l1) FILTER (event_type = 'view') AS department,
        list(event_time) FILTER (event_type = 'cart') AS cart_times,
        max(event_time) FILTER (event_type = 'purchase') AS last_purchase
    FROM ({{shop_events}})
    WHERE user_session <> ''
    GROUP BY user_id, user_session, product_id
    HAVING viewed_at IS NOT NULL
)
SELECT
    viewed_at::DATE AS view_date, department AS category_l1, count(*) AS viewed, count(carted_at) AS carted,
    count(*) FILTER (last_purchase >= carted_at) AS purchased,
    carted / viewed AS cart_rate, purchased / nullif(carted, 0) AS purchase_rate
FROM (SELECT *, list_min(list_filter(cart_times, lambda t: t >= viewed_at)) AS carted_at FROM journeys)
GROUP BY 1, 2
