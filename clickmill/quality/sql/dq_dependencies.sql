WITH assumed (table_name, determinant, dependent) AS (
    VALUES
        ('silver_events', 'category_id', 'category_code'),
        ('silver_events', 'product_id,event_time', 'price'),
        ('silver_events', 'user_session', 'user_id'),
        ('gold_categories', 'category_code', 'category_l1'),
        ('gold_categories', 'category_code', 'category_l2'),
        ('gold_facts', 'event_id', 'product_sk')
), cells (dependent, key, value) AS (
    SELECT 'category_code', category_id::VARCHAR, category_code FROM silver_events
    UNION ALL SELECT 'price', product_id || ' ' || event_time, (price + 0.0)::VARCHAR FROM silver_events
    UNION ALL SELECT 'user_id', user_session, user_id::VARCHAR FROM silver_events
    UNION ALL SELECT 'category_l1', category_code, category_l1 FROM gold_categories
    UNION ALL SELECT 'category_l2', category_code, category_l2 FROM gold_categories
    UNION ALL SELECT 'product_sk', event_id, product_sk::VARCHAR FROM gold_facts
), per_key AS (
    SELECT dependent, key, count(*) AS variants, sum(copies) - max(copies) AS dissenters
    FROM (SELECT dependent, key, value, count(*) AS copies FROM cells WHERE key IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    table_name, determinant, dependent,
    count(key) AS key_count,
    count(*) FILTER (variants > 1) AS ambiguous_keys,
    coalesce(sum(dissenters), 0)::BIGINT AS rows_to_change,
    ambiguous_keys = 0 AS passed
FROM assumed LEFT JOIN per_key USING (dependent)
GROUP BY table_name, determinant, dependent
