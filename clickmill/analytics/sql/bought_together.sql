WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT user_id, product_id FROM silver_events WHERE event_type = 'purchase')
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_buyers,
    a.buyers AS buyers_a, b.buyers AS buyers_b,
    count(*) / a.buyers AS confidence_ab, count(*) / b.buyers AS confidence_ba,
    count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 2
