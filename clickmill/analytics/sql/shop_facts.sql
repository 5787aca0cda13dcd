-- The facts with the amount paid.
SELECT *, CASE WHEN event_type = 'purchase' AND isfinite(price_at_event) THEN price_at_event ELSE 0 END AS paid
FROM gold_facts
