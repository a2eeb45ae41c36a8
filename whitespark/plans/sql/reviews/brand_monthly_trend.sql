SELECT brand_name, review_month, CAST(n AS BIGINT) AS review_count, CASE WHEN (rated) <> 0 THEN CAST((2 * CAST(rsum AS HUGEINT) * 100 + (rated)) // (2 * CAST(rated AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating,
       CAST(des AS BIGINT) AS desire_count, CAST(com AS BIGINT) AS complaint_count,
       CASE WHEN (n) <> 0 THEN CAST((2 * CAST(des * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS desire_rate, CASE WHEN (n) <> 0 THEN CAST((2 * CAST(pos * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS positive_rate,
       CASE WHEN (n) <> 0 THEN CAST((2 * CAST(neg * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS negative_rate
FROM (SELECT p.brand_name, CAST(date_trunc('month', f.review_date) AS DATE) AS review_month, count(*) AS n,
             sum(f.rating) AS rsum, count(f.rating) AS rated, count(*) FILTER (WHERE f.desire_flag) AS des,
             count(*) FILTER (WHERE f.complaint_flag) AS com,
             count(*) FILTER (WHERE f.sentiment_bucket = 'positive') AS pos,
             count(*) FILTER (WHERE f.sentiment_bucket = 'negative') AS neg
      FROM fct_reviews f JOIN stg_products p ON f.product_id = p.product_id
      WHERE f.review_date IS NOT NULL AND p.brand_name IS NOT NULL GROUP BY 1, 2)
