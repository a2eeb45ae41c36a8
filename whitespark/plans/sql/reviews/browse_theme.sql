, evidence AS (
    SELECT f.review_id, f.review_text, f.rating, f.desire_category, d.product_name
    FROM focal f JOIN dim_products d ON f.product_id = d.product_id
    WHERE f.desire_flag AND f.review_text IS NOT NULL
    ORDER BY f.review_id, f.review_text LIMIT 2000
)
SELECT desire_category, CAST(row_number() OVER (PARTITION BY desire_category ORDER BY review_id, review_text) AS INTEGER) AS position,
       product_name, rating, review_text
FROM evidence WHERE desire_category IS NOT NULL
QUALIFY position <= 50
