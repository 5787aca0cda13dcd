SELECT
    product_sk, product_id, category_id, brand, price, valid_from,
    lead(valid_from) OVER by_start AS valid_to,
    lead(valid_from) OVER by_start IS NULL AS is_current
FROM gold_products
WINDOW by_start AS (PARTITION BY product_id ORDER BY valid_from, product_sk)
