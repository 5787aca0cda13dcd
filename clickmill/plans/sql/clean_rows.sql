-- The distinct complete events of the relation `raw`.
SELECT DISTINCT * EXCLUDE (source), event_time::DATE AS event_date
FROM ({{typed_rows}})
WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
