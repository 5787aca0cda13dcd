WITH anchors AS (
    FROM gold_products QUALIFY valid_from = max(valid_from) OVER (PARTITION BY product_id)
), events AS (
    SELECT e.* FROM silver_events e LEFT JOIN anchors USING (product_id)
    WHERE valid_from IS NULL OR event_time > valid_from
), continued AS (
    FROM anchors SEMI JOIN events USING (product_id)
), openings AS (
    SELECT * FROM (FROM continued UNION ALL BY NAME FROM ({{product_states}}))
    WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY {{opens_version}}
)
FROM gold_products ANTI JOIN continued USING (product_sk)
UNION ALL
{{chained_openings}}
