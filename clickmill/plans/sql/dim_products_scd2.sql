WITH events AS (FROM silver_events)
FROM ({{product_versions}})
