-- Whether the version `v` covers the event `e`.
v.product_id = e.product_id AND v.valid_from <= e.event_time AND coalesce(v.valid_to, 'infinity') > e.event_time
