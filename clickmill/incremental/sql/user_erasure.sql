WITH held (table_name, partition_date, id_text) AS (
    SELECT 'landed_events', NULL::DATE, user_id FROM landed_events
    UNION ALL SELECT 'bronze_events', ingestion_date, user_id FROM bronze_events
    UNION ALL SELECT 'silver_events', event_date, user_id::VARCHAR FROM silver_events
    UNION ALL SELECT 'gold_facts', event_date, user_id::VARCHAR FROM gold_facts
    UNION ALL SELECT 'gold_users', NULL, user_id::VARCHAR FROM gold_users
), listed AS (
    SELECT user_id FROM gold_users WHERE first_event_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'
)
SELECT
    table_name, partition_date, count(*) AS rows_before, count(*) - count(user_id) AS rows_after,
    count(DISTINCT user_id) AS users_erased
FROM held
LEFT JOIN listed ON user_id = try_cast(regexp_extract(id_text, '^[ \x09-\x0D]*([+-]?\d+)[ \x09-\x0D]*$', 1) AS BIGINT)
GROUP BY ALL
