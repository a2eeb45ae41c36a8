SELECT DISTINCT brand_name FROM stg_products
