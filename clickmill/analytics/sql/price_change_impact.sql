WITH changes AS (
    SELECT
        product_id, valid_from AS changed_at,
        lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price, price AS new_price
    FROM gold_products
    QUALIFY isfinite(old_price) AND isfinite(new_price) AND old_price <> new_price
)
SELECT
    c.*,
    count(*) FILTER (event_type = 'view' AND event_time < changed_at) AS views_before,
    count(*) FILTER (event_type = 'purchase' AND event_time < changed_at) AS purchases_before,
    count(*) FILTER (event_type = 'view' AND event_time >= changed_at) AS views_after,
    count(*) FILTER (event_type = 'purchase' AND event_time >= changed_at) AS purchases_after
FROM changes c
LEFT JOIN (FROM gold_facts JOIN gold_products USING (product_sk)) f
    ON f.product_id = c.product_id
    AND event_time >= changed_at - INTERVAL 7 DAY
    AND event_time < changed_at + INTERVAL 7 DAY
GROUP BY 1, 2, 3, 4
