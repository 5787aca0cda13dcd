WITH events AS (FROM silver_events), versions AS ({{product_versions}})
FROM ({{event_facts}})
