SELECT f.review_id, f.review_text, f.rating, f.desire_category, f.sentiment_bucket, d.product_name
FROM focal f JOIN dim_products d ON f.product_id = d.product_id
WHERE f.desire_flag AND f.review_text IS NOT NULL
ORDER BY f.review_id, f.review_text LIMIT 2000
