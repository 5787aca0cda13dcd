WITH judged AS (
    SELECT
        event_date,
        (SELECT count(*) FROM gold_products v WHERE {{covers}}) AS covering,
        event_time < (SELECT min(valid_from) FROM gold_products v WHERE v.product_id = e.product_id) AS early
    FROM silver_events e
)
SELECT
    event_date,
    count(*) AS event_count,
    count(*) FILTER (covering = 1) AS matched,
    count(*) FILTER (covering > 1) AS ambiguous,
    count(*) FILTER (early IS NULL) AS unknown_product,
    count(*) FILTER (early) AS too_early,
    count(*) FILTER (covering = 0 AND NOT early) AS in_gap,
    matched / event_count AS match_rate
FROM judged
GROUP BY event_date
