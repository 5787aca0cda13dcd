WITH sightings AS (
    SELECT user_id, first_event_ts AS seen FROM gold_users
    UNION ALL
    SELECT user_id, event_time FROM gold_facts
), earliest AS (
    SELECT user_id, min(seen) AS seen FROM sightings GROUP BY user_id
)
SELECT
    user_id,
    if(seen = stored.first_event_ts, stored.first_event_date, seen::DATE) AS first_event_date,
    seen AS first_event_ts,
    CASE
        WHEN stored.first_event_ts IS NULL THEN 'inserted'
        WHEN seen < stored.first_event_ts THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM earliest LEFT JOIN gold_users stored USING (user_id)
