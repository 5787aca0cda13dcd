WITH expected (column_name, expected_type) AS (
    VALUES
        ('event_time', 'timestamp'), ('event_type', 'string'), ('product_id', 'bigint'),
        ('category_id', 'bigint'), ('category_code', 'string'), ('brand', 'string'),
        ('price', 'double'), ('user_id', 'bigint'), ('user_session', 'string')
), actual AS (
    SELECT table_name, column_name, replace(lower(data_type), 'varchar', 'string') AS actual_type
    FROM information_schema.columns
    WHERE table_name IN ('landed_events', 'bronze_events', 'silver_events', 'gold_facts')
)
SELECT
    table_name, column_name, expected_type, actual_type,
    CASE
        WHEN actual_type IS NULL THEN 'missing'
        WHEN expected_type IS NULL THEN 'extra'
        WHEN actual_type = expected_type THEN 'ok'
        ELSE 'wrong_type'
    END AS status,
    bool_and(actual_type IS NOT NULL) OVER (PARTITION BY table_name) AS table_passed
FROM (FROM expected, (SELECT DISTINCT table_name FROM actual)) FULL JOIN actual USING (table_name, column_name)
