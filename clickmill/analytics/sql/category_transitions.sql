WITH paths AS (
    SELECT user_id, user_session, list(category_l1 ORDER BY event_time, category_l1) AS departments
    FROM ({{shop_events}})
    WHERE user_session <> ''
    GROUP BY ALL
), steps AS (
    SELECT user_id, user_session, unnest([NULL] || departments) AS from_l1, unnest(departments || [NULL]) AS to_l1
    FROM paths
)
SELECT
    from_l1, to_l1, count(*) AS moves, count(DISTINCT (user_id, user_session)) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_l1) AS share
FROM steps
WHERE from_l1 IS DISTINCT FROM to_l1
GROUP BY from_l1, to_l1
