WITH raw AS (FROM bronze_events WHERE ingestion_date <> DATE '2024-04-28'),
events AS ({{clean_rows}}), versions AS ({{product_versions}})
SELECT
    facts.*, min(event_time) OVER (PARTITION BY user_id) AS first_event_ts,
    product_id, category_id, brand, price AS version_price, valid_from, valid_to, is_current
FROM ({{event_facts}}) facts LEFT JOIN versions USING (product_sk)
