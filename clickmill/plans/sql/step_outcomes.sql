-- The status of each step of a build from the relation `raw`, whose ingestion is the relation `first_step`.
WITH events AS ({{clean_rows}}), categories AS (
    SELECT DISTINCT category_id, category_code FROM events
), gold (step, job_name, written, sound) AS (
    SELECT 3, 'dim_users', count(DISTINCT user_id), true FROM events
    UNION ALL SELECT 4, 'dim_categories', count(*), count(*) = count(DISTINCT category_id) FROM categories
    UNION ALL SELECT 5, 'dim_products_scd2', count(*), count(*) = count(DISTINCT product_sk) FROM ({{product_versions}})
    UNION ALL SELECT 6, 'fact_events', count(*), true FROM events
), steps AS (
    FROM gold
    UNION ALL SELECT 1, 'ingestion', written, written > 0 FROM first_step
    UNION ALL SELECT 2, 'cleaning', count(*), count(*) > 0 FROM events
    UNION ALL SELECT 7, 'publish', sum(written), true FROM gold
)
SELECT
    step,
    job_name,
    CASE
        WHEN step > min(step) FILTER (NOT sound) OVER () THEN 'not_run'
        WHEN written IS NULL THEN 'skipped'
        WHEN sound THEN 'success'
        ELSE 'failed'
    END AS status,
    if(status = 'not_run', NULL, written)::BIGINT AS rows_processed
FROM steps
