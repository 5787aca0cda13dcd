-- One fact per row of the relation `events`, with the last-started covering row of the relation `versions`.
SELECT
    sha256(concat_ws('|', user_id, product_id, event_time)) AS event_id,
    user_id,
    (SELECT arg_max(v.product_sk, v.valid_from) FROM versions v WHERE {{covers}}) AS product_sk,
    event_time, event_type, price AS price_at_event, user_session, event_date
FROM events e
