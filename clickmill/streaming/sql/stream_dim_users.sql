{{dim_users}}
