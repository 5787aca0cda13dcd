SELECT
    event_date,
    {{event_counts}},
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    count(DISTINCT (user_id, user_session)) FILTER (user_session <> '') AS session_count,
    sum(paid) AS revenue
FROM ({{shop_facts}})
WHERE event_date BETWEEN DATE '2024-01-15' AND DATE '2024-02-11'
GROUP BY event_date
