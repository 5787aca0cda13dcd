WITH events AS (FROM silver_events), versions AS (FROM gold_products)
FROM ({{event_facts}})
