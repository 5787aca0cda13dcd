SELECT
    week_start,
    category_l1,
    row_number() OVER (
        PARTITION BY week_start, category_l1 ORDER BY count(*) DESC, count(DISTINCT user_id) DESC, product_id
    )::INT AS sales_rank,
    product_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(paid) AS revenue
FROM ({{shop_events}})
WHERE event_type = 'purchase'
GROUP BY week_start, category_l1, product_id
QUALIFY sales_rank <= 10
