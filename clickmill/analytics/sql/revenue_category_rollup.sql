WITH bought AS (
    SELECT user_id, paid, coalesce(category_l1, 'unknown') AS l1, coalesce(category_l2, 'unknown') AS l2
    FROM ({{shop_facts}})
    LEFT JOIN gold_products USING (product_sk)
    LEFT JOIN (
        FROM gold_categories QUALIFY category_code = min(category_code) OVER (PARTITION BY category_id)
    ) USING (category_id)
    WHERE event_type = 'purchase'
)
SELECT
    (2 - grouping(l1) - grouping(l2))::INT AS depth, l1 AS category_l1, l2 AS category_l2,
    count(*) AS purchases, count(DISTINCT user_id) AS buyers, coalesce(sum(paid), 0) AS revenue
FROM bought
GROUP BY ROLLUP (l1, l2)
