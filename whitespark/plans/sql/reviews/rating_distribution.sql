SELECT rating, CAST(count(*) AS BIGINT) AS review_count FROM focal GROUP BY rating
