WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS begins
    FROM ({{shop_events}})
)
SELECT
    user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases, sum(paid) AS revenue
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY event_time) AS visit_no FROM marked)
GROUP BY user_id, visit_no
