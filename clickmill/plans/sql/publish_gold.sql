WITH counted (table_name, row_count, filled) AS (
    SELECT 'dim_users', (SELECT count(*) FROM gold_users), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM gold_users)
    UNION ALL
    SELECT 'dim_categories', (SELECT count(*) FROM gold_categories), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM gold_categories)
    UNION ALL
    SELECT 'dim_products_scd2', (SELECT count(*) FROM gold_products), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM gold_products)
    UNION ALL
    SELECT 'fact_events', (SELECT count(*) FROM gold_facts), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM gold_facts)
)
SELECT
    table_name, row_count, len(filled)::INT AS column_count,
    (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM counted
