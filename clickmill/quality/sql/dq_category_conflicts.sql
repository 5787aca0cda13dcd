WITH pairs AS (
    SELECT
        category_id, category_code, count(*) AS event_count, count(DISTINCT product_id) AS product_count,
        min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM silver_events
    GROUP BY ALL
), judged AS (
    SELECT
        category_id,
        category_code,
        CASE
            WHEN category_id IS NULL THEN 'null_id'
            WHEN count(*) OVER (PARTITION BY category_id) > 1 THEN 'many_codes'
            WHEN NOT EXISTS (FROM gold_categories g WHERE g.category_id = p.category_id) THEN 'new_id'
            WHEN NOT EXISTS (
                FROM gold_categories g WHERE g.category_id = p.category_id AND g.category_code = p.category_code
            ) THEN 'new_code'
        END AS problem,
        event_count, product_count, first_seen, last_seen
    FROM pairs p
)
FROM judged WHERE problem IS NOT NULL
