-- The facts of a full build over the old loads and the new one.
WITH
    raw AS (SELECT * EXCLUDE (ingestion_date) FROM bronze_events UNION ALL BY NAME FROM landed_events),
    events AS ({{clean_rows}}),
    versions AS ({{product_versions}})
FROM ({{event_facts}})
