WITH RECURSIVE holders AS (
    SELECT DISTINCT user_id, user_session FROM silver_events WHERE user_session <> ''
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM holders a JOIN holders b USING (user_session)
), reached AS (
    SELECT user_id, user_id AS one FROM silver_events
    UNION
    SELECT user_id, other FROM reached JOIN links USING (one)
), sightings AS (
    SELECT user_id AS one, min(event_time) AS first_ts FROM silver_events GROUP BY 1
)
SELECT user_id, min(one) AS person_id, count(*) AS id_count, min(first_ts) AS person_first_ts
FROM reached JOIN sightings USING (one)
GROUP BY user_id
