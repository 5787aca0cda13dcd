SELECT date_trunc('hour', event_time) AS hour_start, category_l1, {{event_counts}}, sum(paid) AS revenue
FROM ({{shop_events}})
GROUP BY 1, 2
