-- The checks of a release of the relations `users`, `categories`, `versions` and `facts`.
FROM (VALUES
    ('has_rows', (SELECT count(*) = 0 FROM users)::BIGINT + (SELECT count(*) = 0 FROM categories)::BIGINT
        + (SELECT count(*) = 0 FROM versions)::BIGINT + (SELECT count(*) = 0 FROM facts)::BIGINT),
    ('user_key', (SELECT count(*) - count(DISTINCT user_id) FROM users)),
    ('category_key', (SELECT count(*) - count(DISTINCT category_id) FROM categories)),
    ('product_key', (SELECT count(*) - count(DISTINCT product_sk) FROM versions)),
    ('event_key', (SELECT count(*) - count(DISTINCT event_id) FROM facts)),
    ('category_levels', (SELECT count(*) FROM categories WHERE category_l1 IS NULL OR category_l2 IS NULL)),
    ('one_current', (SELECT count(*) FROM (SELECT 1 FROM versions GROUP BY product_id HAVING count(*) FILTER (is_current) <> 1))),
    ('current_open', (SELECT count(*) FROM versions WHERE is_current AND valid_to IS NOT NULL)),
    ('interval_order', (SELECT count(*) FROM versions WHERE NOT is_current AND valid_to <= valid_from)),
    ('fact_user', (SELECT count(user_id) FROM facts ANTI JOIN users USING (user_id))),
    ('fact_product', (SELECT count(product_sk) FROM facts ANTI JOIN versions USING (product_sk))),
    ('product_category', (SELECT count(category_id) FROM versions ANTI JOIN categories USING (category_id))),
    ('fact_interval', (
        SELECT count(*) FROM facts JOIN versions USING (product_sk) WHERE valid_from > event_time OR valid_to <= event_time))
) checks (check_name, violations)
