WITH counted (table_name, key_columns, total_rows, distinct_rows) AS (
    SELECT 'landed_events', '*', count(*), count(DISTINCT t) FROM landed_events t
    UNION ALL
    SELECT 'silver_events', '*', count(*), count(DISTINCT t) FROM silver_events t
    UNION ALL
    SELECT 'silver_events', 'user_id,product_id,event_time', count(*), count(DISTINCT (user_id, product_id, event_time))
    FROM silver_events
    UNION ALL
    SELECT
        'silver_events', 'user_session,product_id,event_type', count(*),
        count(DISTINCT (user_session, product_id, event_type))
    FROM silver_events
    UNION ALL
    SELECT 'gold_facts', 'event_id,event_type', count(*), count(DISTINCT (event_id, event_type)) FROM gold_facts
)
SELECT *, total_rows - distinct_rows AS duplicate_rows, total_rows = distinct_rows AS passed FROM counted
