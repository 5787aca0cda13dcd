SELECT midnight::DATE AS snapshot_date, product_id, product_sk, category_id, brand, price, valid_from
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-26', INTERVAL 7 DAY) days (midnight)
JOIN gold_products ON valid_from <= midnight AND coalesce(valid_to, 'infinity') > midnight
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY midnight, product_id)
