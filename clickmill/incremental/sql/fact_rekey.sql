WITH resolved AS (
    SELECT
        event_id, event_time, event_date, product_id, product_sk AS old_product_sk,
        (SELECT arg_max(v.product_sk, v.valid_from) FROM gold_products v WHERE {{covers}}) AS new_product_sk
    FROM (FROM gold_facts JOIN gold_products USING (product_sk)) e
)
FROM resolved WHERE new_product_sk IS DISTINCT FROM old_product_sk
