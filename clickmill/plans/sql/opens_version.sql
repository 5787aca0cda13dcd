-- Whether a state opens a version, given the window `in_time` over its product's states.
coalesce(
    lag(price) OVER in_time <> price
    OR lag(category_id) OVER in_time <> category_id
    OR lag(brand) OVER in_time <> brand,
    true
)
