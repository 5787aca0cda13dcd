{{dim_products_scd2}}
