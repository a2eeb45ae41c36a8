SELECT is_focal, price_tier, CAST(n AS BIGINT) AS review_count, CAST(pc AS BIGINT) AS product_count,
       CASE WHEN (rated) <> 0 THEN CAST((2 * CAST(rsum AS HUGEINT) * 100 + (rated)) // (2 * CAST(rated AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating, CASE WHEN (n) <> 0 THEN CAST((2 * CAST(des * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS desire_rate, CASE WHEN (n) <> 0 THEN CAST((2 * CAST(com * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS complaint_rate
FROM (SELECT f.is_focal, d.price_tier, count(*) AS n, count(DISTINCT f.product_id) AS pc, sum(f.rating) AS rsum,
             count(f.rating) AS rated, count(*) FILTER (WHERE f.desire_flag) AS des, count(*) FILTER (WHERE f.complaint_flag) AS com
      FROM fct_reviews f JOIN dim_products d ON f.product_id = d.product_id GROUP BY 1, 2)
