WITH stages (stage, row_count, second_check, faults) AS (
    SELECT 'bronze', count(*), 'schema_validation', (
        SELECT count(*) FROM ({{dq_schema}}) WHERE table_name = 'bronze_events' AND status = 'missing'
    )
    FROM bronze_events
    UNION ALL
    SELECT 'silver', count(*), 'null_validation', 3 * count(*) - count(event_time) - count(user_id) - count(product_id)
    FROM silver_events
    UNION ALL
    SELECT 'dim_users', count(*), 'primary_key_validation', count(*) - count(DISTINCT user_id) FROM gold_users
    UNION ALL
    SELECT 'dim_categories', count(*), 'primary_key_validation', count(*) - count(DISTINCT category_id)
    FROM gold_categories
    UNION ALL
    SELECT 'dim_products_scd2', count(*), 'primary_key_validation', count(*) - count(DISTINCT product_sk)
    FROM gold_products
    UNION ALL
    SELECT 'fact_events', count(*), 'null_validation', 3 * count(*) - count(event_id) - count(user_id) - count(event_time)
    FROM gold_facts
)
SELECT
    stage,
    unnest(['row_count', second_check]) AS check_name,
    unnest([row_count, faults]) AS observed,
    unnest([row_count > 0, faults = 0]) AS passed,
    row_count > 0 AND faults = 0 AS overall_passed
FROM stages
