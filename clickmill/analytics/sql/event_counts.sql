-- The aggregates that count events in all and by type.
count(*) AS event_count,
count(*) FILTER (event_type = 'view') AS views,
count(*) FILTER (event_type = 'cart') AS carts,
count(*) FILTER (event_type = 'purchase') AS purchases
