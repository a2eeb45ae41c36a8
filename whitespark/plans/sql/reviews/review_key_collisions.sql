SELECT review_id, CAST(count(*) AS BIGINT) AS rows FROM stg_reviews GROUP BY review_id HAVING count(*) >= 2
