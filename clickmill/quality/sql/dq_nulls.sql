WITH counted (table_name, column_name, null_count) AS (
    SELECT 'bronze_events', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['event_time', 'user_id', 'product_id'])) FROM bronze_events) ON COLUMNS(*)
    )
    UNION ALL SELECT 'silver_events', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['event_time', 'user_id', 'product_id'])) FROM silver_events) ON COLUMNS(*)
    )
    UNION ALL SELECT 'gold_facts', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['event_id', 'user_id', 'event_time', 'product_sk'])) FROM gold_facts) ON COLUMNS(*)
    )
    UNION ALL SELECT 'gold_categories', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['category_l1', 'category_l2'])) FROM gold_categories) ON COLUMNS(*)
    )
)
SELECT *, null_count = 0 AS passed, max(null_count) OVER (PARTITION BY table_name) = 0 AS table_passed FROM counted
