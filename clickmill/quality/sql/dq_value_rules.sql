SELECT event_date, count(*) AS row_count, rule, count(*) FILTER (holds IS NOT true) AS violations
FROM silver_events, LATERAL (
    VALUES
        ('known_event_type', event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')),
        ('has_session', user_session <> ''),
        ('has_category_id', category_id IS NOT NULL),
        ('no_empty_category_level', NOT list_contains(string_split(category_code, '.'), '')),
        ('positive_price', isfinite(price) AND price > 0),
        ('filed_under_its_day', event_date = event_time::DATE)
) rules (rule, holds)
GROUP BY event_date, rule
