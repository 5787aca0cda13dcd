WITH cells AS (
    SELECT
        category_l1, product_id, ln(price) AS x, count(*) FILTER (event_type = 'view') AS w,
        count(*) FILTER (event_type = 'purchase') / w AS y
    FROM ({{shop_events}})
    WHERE finite_price > 0
    GROUP BY category_l1, product_id, price
    HAVING w > 0
), centred AS (
    SELECT
        category_l1, product_id, w,
        x - sum(w * x) OVER product / sum(w) OVER product AS dx,
        y - sum(w * y) OVER product / sum(w) OVER product AS dy
    FROM cells
    WINDOW product AS (PARTITION BY category_l1, product_id)
    QUALIFY count(*) OVER product > 1
)
SELECT
    category_l1, count(DISTINCT product_id) AS product_count, count(*) AS cell_count, sum(w)::BIGINT AS views,
    sum(w * dx * dy) / sum(w * dx * dx) AS slope
FROM centred
GROUP BY category_l1
