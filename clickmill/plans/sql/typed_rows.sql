-- Each row of the relation `raw`, as `source`, with its nine values typed and normalised.
WITH stripped AS (
    SELECT
        raw AS source,
        regexp_extract(
            trim(event_time, white),
            '^(\d{4}-\d\d-\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?(?: UTC|Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
        ) AS t,
        list_transform(
            [product_id, category_id, user_id],
            lambda id: CASE WHEN regexp_full_match(trim(id, white), '[+-]?\d+') THEN try_cast(trim(id, white) AS BIGINT) END
        ) AS ids,
        CASE
            WHEN regexp_full_match(trim(price, white), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(trim(price, white) AS DOUBLE)
        END AS amount
    FROM raw, (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS white)
)
SELECT
    source,
    CASE WHEN t.day >= '0001' THEN try_cast(t.day || ' ' || t.clock || t.fraction AS TIMESTAMP) END
        - to_minutes(coalesce(try_cast(t.sign || t.hours AS INT) * 60 + try_cast(t.sign || t.minutes AS INT), 0)) AS event_time,
    trim(lower(source.event_type), ' ') AS event_type,
    ids[1] AS product_id,
    ids[2] AS category_id,
    trim(lower(coalesce(source.category_code, 'unknown')), ' ') AS category_code,
    trim(lower(coalesce(source.brand, 'unknown')), ' ') AS brand,
    CASE WHEN isfinite(amount) THEN amount END AS price,
    ids[3] AS user_id,
    trim(lower(source.user_session), ' ') AS user_session
FROM stripped
