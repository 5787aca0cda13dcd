WITH moved AS (
    SELECT seen.*, if(stored.user_id IS NULL, 'inserted', 'updated') AS action
    FROM ({{dim_users}}) seen LEFT JOIN gold_users stored ON seen.user_id = stored.user_id
    WHERE stored.user_id IS NULL OR seen.first_event_ts < stored.first_event_ts
)
FROM moved
UNION ALL
SELECT *, 'unchanged' FROM gold_users ANTI JOIN moved USING (user_id)
