-- Silver with the department, the week, the finite price and the amount paid.
SELECT
    *,
    split_part(category_code, '.', 1) AS category_l1,
    date_trunc('week', event_date)::DATE AS week_start,
    CASE WHEN isfinite(price) THEN price END AS finite_price,
    CASE WHEN event_type = 'purchase' AND isfinite(price) THEN price ELSE 0 END AS paid
FROM silver_events
