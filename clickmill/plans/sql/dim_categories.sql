SELECT DISTINCT
    category_id,
    category_code,
    string_split(category_code, '.')[1] AS category_l1,
    coalesce(string_split(category_code, '.')[2], 'unknown') AS category_l2
FROM silver_events
