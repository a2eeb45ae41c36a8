SELECT * FROM stg_reviews
