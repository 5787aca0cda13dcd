WITH events AS (
    SELECT date_trunc('hour', event_time) AS hour_start, user_id FROM silver_events
), hours AS (
    SELECT hour_start, count(user_id) AS event_count
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM events)
    LEFT JOIN events USING (hour_start)
    GROUP BY hour_start
), baselines AS (
    SELECT hour_start + to_weeks(ahead::INT) AS hour_start, median(event_count) AS baseline
    FROM hours, range(1, 5) weeks (ahead)
    GROUP BY 1
    HAVING count(*) = 4
)
SELECT
    *,
    CASE
        WHEN coalesce(baseline, 0) < 10 THEN 'no_baseline'
        WHEN event_count * 4 < baseline THEN 'drop'
        WHEN event_count > baseline * 2 THEN 'spike'
        ELSE 'normal'
    END AS verdict
FROM hours LEFT JOIN baselines USING (hour_start)
