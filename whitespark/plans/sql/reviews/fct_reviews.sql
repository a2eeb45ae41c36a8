SELECT review_id, product_id, author_id, rating, review_date, is_recommended, review_title, review_text, skin_tone, skin_type, is_focal, sentiment_bucket, complaint_flag, desire_flag, desire_category, CASE WHEN desire_flag THEN review_text END AS desire_text FROM fct_reviews
