WITH raw AS (FROM bronze_events), cells AS (
    SELECT
        source.ingestion_date,
        unnest(['event_time', 'product_id', 'category_id', 'user_id', 'price']) AS column_name,
        unnest([source.event_time, source.product_id, source.category_id, source.user_id, source.price]) AS text,
        unnest([event_time IS NULL, product_id IS NULL, category_id IS NULL, user_id IS NULL, price IS NULL]) AS lost
    FROM ({{typed_rows}})
)
SELECT
    ingestion_date,
    column_name,
    count(*) FILTER (text IS NULL) AS null_rows,
    count(*) FILTER (NOT lost) AS readable_rows,
    count(text) FILTER (lost) AS unreadable_rows,
    first(text ORDER BY copies DESC, text) FILTER (lost AND text IS NOT NULL) AS commonest_bad
FROM (SELECT *, count(*) OVER (PARTITION BY ingestion_date, column_name, text) AS copies FROM cells)
GROUP BY ingestion_date, column_name
