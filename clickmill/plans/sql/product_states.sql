-- The greatest state of each product and moment in the relation `events`.
SELECT product_id, event_time AS valid_from, category_id, brand, price
FROM events
QUALIFY row_number() OVER (
    PARTITION BY product_id, event_time
    ORDER BY price DESC NULLS LAST, category_id DESC NULLS LAST, brand DESC NULLS LAST
) = 1
