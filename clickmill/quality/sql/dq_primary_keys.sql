WITH counted (table_name, column_name, total_rows, real_keys, filled) AS (
    SELECT 'gold_users', 'user_id', count(*), count(DISTINCT user_id), count(user_id) FROM gold_users
    UNION ALL
    SELECT 'gold_categories', 'category_id', count(*), count(DISTINCT category_id), count(category_id)
    FROM gold_categories
    UNION ALL
    SELECT 'gold_products', 'product_sk', count(*), count(DISTINCT product_sk), count(product_sk) FROM gold_products
    UNION ALL
    SELECT 'gold_facts', 'event_id', count(*), count(DISTINCT event_id), count(event_id) FROM gold_facts
)
SELECT
    table_name, column_name, total_rows,
    real_keys + (filled < total_rows)::INT AS distinct_values,
    total_rows - filled AS null_count,
    total_rows = distinct_values AS is_unique,
    null_count = 0 AS is_non_null,
    is_unique AND is_non_null AS passed
FROM counted
