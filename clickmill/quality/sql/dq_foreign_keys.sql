SELECT relation, orphan_key, count(*) AS child_rows
FROM (
    SELECT 'fact_user' AS relation, user_id AS orphan_key FROM gold_facts ANTI JOIN gold_users USING (user_id)
    UNION ALL SELECT 'fact_product', product_sk FROM gold_facts ANTI JOIN gold_products USING (product_sk)
    UNION ALL SELECT 'product_category', category_id FROM gold_products ANTI JOIN gold_categories USING (category_id)
)
WHERE orphan_key IS NOT NULL
GROUP BY ALL
