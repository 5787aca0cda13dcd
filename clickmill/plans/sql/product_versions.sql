-- The Type 2 product history of the relation `events`.
WITH openings AS (
    SELECT * FROM ({{product_states}})
    WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY {{opens_version}}
)
SELECT
    new_sk AS product_sk, product_id, category_id, brand, price, valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM openings JOIN ({{version_keys}}) USING (product_id, valid_from)
