WITH events AS (FROM silver_events), changes AS (
    SELECT * FROM ({{product_states}})
    WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY {{opens_version}}
), seen AS (
    SELECT v.*, max(event_time) AS last_seen, count(*) AS event_count
    FROM events e ASOF JOIN changes v ON e.product_id = v.product_id AND e.event_time >= v.valid_from
    GROUP BY ALL
)
SELECT
    product_id, row_number() OVER in_time AS version_no, valid_from AS first_seen, last_seen, price, category_id, brand,
    lag(price) OVER in_time AS prev_price,
    lag(category_id) OVER in_time AS prev_category_id,
    lag(brand) OVER in_time AS prev_brand,
    event_count
FROM seen
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
