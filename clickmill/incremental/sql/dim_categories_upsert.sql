WITH best AS (
    SELECT
        category_id,
        category_code,
        string_split(category_code, '.')[1] AS category_l1,
        coalesce(string_split(category_code, '.')[2], 'unknown') AS category_l2
    FROM (
        SELECT category_id, category_code, event_time FROM silver_events
        UNION ALL
        SELECT category_id, category_code, NULL FROM gold_categories
    )
    WHERE category_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY category_id ORDER BY category_code IN ('unknown', ''), event_time DESC NULLS LAST, category_code
    ) = 1
)
SELECT
    best.*,
    CASE
        WHEN count(stored.category_id) = 0 THEN 'inserted'
        WHEN count(*) = 1 AND bool_and(
            stored.category_code = best.category_code
            AND stored.category_l1 = best.category_l1
            AND stored.category_l2 = best.category_l2
        ) THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM best LEFT JOIN gold_categories stored ON best.category_id = stored.category_id
GROUP BY 1, 2, 3, 4
