WITH texts AS (
    SELECT product_id::VARCHAR AS product_id, user_id::VARCHAR AS user_id, user_session, brand FROM silver_events
)
SELECT column_name, key_value, count(*) AS approx_rows, total_rows
FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE key_value), (SELECT count(*) AS total_rows FROM texts)
GROUP BY ALL
HAVING count(*) * 100 >= total_rows
