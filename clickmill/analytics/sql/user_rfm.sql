WITH buyers AS (
    SELECT
        user_id,
        ((SELECT max(event_date) FROM silver_events) - max(event_date))::INT AS recency_days,
        count(DISTINCT event_date) AS frequency,
        sum(round(paid * 100)::BIGINT)::BIGINT AS spend_cents
    FROM ({{shop_events}})
    WHERE event_type = 'purchase'
    GROUP BY user_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
