WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS audience
    FROM (SELECT DISTINCT user_id, product_id FROM silver_events WHERE event_type = 'view')
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_users,
    count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM viewed a JOIN viewed b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.audience, b.audience
HAVING shared_users >= 5 AND jaccard >= 0.4
