SELECT product_id, category_id, brand, price FROM ({{dim_products_scd2}}) WHERE is_current
