WITH priced AS (
    SELECT *, isfinite(price_at_event) AND isfinite(price) AND isfinite(latest_price) AS comparable
    FROM gold_facts
    JOIN (
        SELECT *, first_value(price) OVER (PARTITION BY product_id ORDER BY valid_from DESC) AS latest_price
        FROM gold_products
    ) USING (product_sk)
    WHERE event_type = 'purchase'
)
SELECT
    brand,
    count(*) AS purchases,
    count(*) FILTER (comparable) AS compared,
    count(*) FILTER (comparable AND price <> latest_price) AS repriced,
    sum(if(comparable, price_at_event, 0)) AS paid_revenue,
    sum(if(comparable, price, 0)) AS version_revenue,
    sum(if(comparable, latest_price, 0)) AS latest_revenue
FROM priced
GROUP BY brand
