WITH lasting AS (
    SELECT
        product_id,
        price,
        epoch(least(
            valid_to, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from), TIMESTAMP '2024-02-26'
        ) - valid_from) AS duration
    FROM gold_products
), counting AS (
    SELECT *, price < max(price) OVER (PARTITION BY product_id) AS discounted
    FROM lasting
    WHERE duration > 0 AND isfinite(price)
)
SELECT
    product_id, count(*) AS version_count, sum(duration) AS priced_seconds,
    min(price) AS min_price, max(price) AS max_price,
    sum(price * duration) / sum(duration) AS avg_price,
    sum(if(discounted, duration, 0)) / sum(duration) AS discounted_share
FROM counting
GROUP BY product_id
