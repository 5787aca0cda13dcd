FROM silver_events
UNION ALL
SELECT *, event_time::DATE
FROM (SELECT * EXCLUDE (event_date) FROM ({{silver_clean}}) EXCEPT SELECT * EXCLUDE (event_date) FROM silver_events)
