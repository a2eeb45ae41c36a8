SELECT author_id, product_id, submission_time, review_text, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (author_id, rating, is_recommended, review_text, review_title, skin_tone, skin_type, product_id,
                            product_name, brand_name, price_usd, submission_time)) AS BIGINT) AS variants
FROM conformed GROUP BY author_id, product_id, submission_time, review_text HAVING count(*) >= 2
