WITH RECURSIVE contents AS (
    SELECT DISTINCT user_id, category_id
    FROM silver_events
    WHERE event_type IN ('cart', 'purchase') AND category_id IS NOT NULL
), subsets AS (
    SELECT user_id, [category_id] AS ids FROM contents
    UNION ALL
    SELECT user_id, ids || [category_id]
    FROM subsets JOIN contents USING (user_id)
    WHERE len(ids) < 4 AND category_id > ids[-1]
), baskets AS (
    SELECT count(DISTINCT user_id) AS basket_total FROM contents
)
SELECT
    array_to_string(ids, ',') AS category_ids, len(ids)::INT AS set_size,
    count(*) AS basket_count, count(*) / basket_total AS support
FROM subsets, baskets
WHERE len(ids) > 1
GROUP BY ids, basket_total
HAVING count(*) >= 3 AND count(*) * 2000 >= basket_total
