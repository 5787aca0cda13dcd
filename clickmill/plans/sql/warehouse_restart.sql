WITH raw AS (FROM landed_events), events AS ({{clean_rows}}), versions AS ({{product_versions}})
SELECT
    facts.*, min(event_time) OVER (PARTITION BY user_id) AS first_event_ts,
    product_id, category_id, brand, price AS version_price, valid_from
FROM ({{event_facts}}) facts LEFT JOIN versions USING (product_sk)
