SELECT lower(brand_name) AS brand_lower, list_sort(list(DISTINCT brand_name)) AS spellings,
       CAST(count(DISTINCT product_id) AS BIGINT) AS product_count
FROM stg_products WHERE brand_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT brand_name) >= 2
