SELECT
    event_date,
    count(*) AS fact_rows,
    count(*) FILTER (event_date <> event_time::DATE) AS wrong_date,
    count(*) FILTER (event_time < first_event_ts) AS before_first_seen,
    count(*) FILTER (id_rows > 1) AS shared_id,
    count(*) - count(product_id) AS unresolved,
    count(product_id) FILTER (event_time < valid_from OR event_time >= valid_to) AS outside_version,
    count(product_id) FILTER (price_at_event IS DISTINCT FROM price) AS other_price,
    count(product_id) FILTER (event_id <> sha256(concat_ws('|', user_id, product_id, event_time))) AS wrong_id
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS id_rows FROM gold_facts)
LEFT JOIN gold_products USING (product_sk)
LEFT JOIN gold_users USING (user_id)
GROUP BY event_date
