-- The relation `openings` as versions that each end where the next starts. Those without a key get one.
SELECT
    coalesce(product_sk, new_sk), product_id, category_id, brand, price, valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS next_start,
    next_start IS NULL
FROM openings JOIN ({{version_keys}}) USING (product_id, valid_from)
