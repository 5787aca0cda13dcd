WITH raw AS (FROM bronze_events), judged AS (
    SELECT
        source.ingestion_date,
        source.ingestion_date - event_time::DATE AS delay,
        CASE
            WHEN event_time IS NULL OR user_id IS NULL OR product_id IS NULL THEN 'rejected'
            WHEN lag(source.ingestion_date) OVER copies = source.ingestion_date THEN 'repeated'
            WHEN row_number() OVER copies > 1 THEN 'resent'
            ELSE 'new'
        END AS fate
    FROM ({{typed_rows}})
    WINDOW copies AS (
        PARTITION BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
        ORDER BY source.ingestion_date
    )
)
SELECT
    ingestion_date,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'resent') AS resent_events,
    count(*) FILTER (fate = 'new') AS new_events,
    count(*) FILTER (fate = 'new' AND delay > 1) AS late_events,
    count(*) FILTER (fate = 'new' AND delay < 0) AS future_events,
    (max(delay) FILTER (fate = 'new'))::INT AS max_delay_days
FROM judged
GROUP BY ingestion_date
