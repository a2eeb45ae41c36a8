SELECT product_id, desire_category, CAST(count(*) AS BIGINT) AS review_count,
       CAST(count(*) FILTER (WHERE desire_flag) AS BIGINT) AS desire_review_count,
       CASE WHEN (count(rating)) <> 0 THEN CAST((2 * CAST(sum(rating) AS HUGEINT) * 100 + (count(rating))) // (2 * CAST(count(rating) AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating
FROM fct_reviews WHERE desire_category IS NOT NULL GROUP BY product_id, desire_category
