WITH events AS (FROM silver_events), observations AS (
    FROM gold_products SEMI JOIN events USING (product_id)
    UNION ALL BY NAME
    FROM ({{product_states}}) ANTI JOIN gold_products USING (product_id, valid_from)
), openings AS (
    SELECT * FROM observations
    WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY product_sk IS NOT NULL OR {{opens_version}}
)
FROM gold_products ANTI JOIN events USING (product_id)
UNION ALL
{{chained_openings}}
