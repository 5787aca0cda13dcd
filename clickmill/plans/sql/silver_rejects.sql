WITH raw AS (FROM bronze_events)
SELECT
    source.*,
    concat_ws(
        ',',
        CASE WHEN typed.event_time IS NULL THEN 'event_time:' || if(source.event_time IS NULL, 'null', 'unreadable') END,
        CASE WHEN typed.user_id IS NULL THEN 'user_id:' || if(source.user_id IS NULL, 'null', 'unreadable') END,
        CASE WHEN typed.product_id IS NULL THEN 'product_id:' || if(source.product_id IS NULL, 'null', 'unreadable') END
    ) AS reasons
FROM ({{typed_rows}}) typed
WHERE reasons <> ''
