WITH spans AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS in_span
    FROM silver_events
)
SELECT
    user_id, max(in_span) AS peak_events, first(event_time ORDER BY in_span DESC, event_time) AS peak_start,
    count(*) AS event_count, count(DISTINCT product_id) AS product_count,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM spans
GROUP BY user_id
HAVING peak_events >= 20
