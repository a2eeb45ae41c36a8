SELECT division, CAST(n AS BIGINT) AS review_count, CAST(bc AS BIGINT) AS brand_count,
       CASE WHEN (rated) <> 0 THEN CAST((2 * CAST(rsum AS HUGEINT) * 100 + (rated)) // (2 * CAST(rated AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating, CASE WHEN (n) <> 0 THEN CAST((2 * CAST(des * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS desire_rate, CASE WHEN (n) <> 0 THEN CAST((2 * CAST(com * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS complaint_rate
FROM (SELECT b.division, count(*) AS n, count(DISTINCT p.brand) AS bc, sum(f.rating) AS rsum, count(f.rating) AS rated,
             count(*) FILTER (WHERE f.desire_flag) AS des, count(*) FILTER (WHERE f.complaint_flag) AS com
      FROM fct_reviews f JOIN dim_products p ON f.product_id = p.product_id
      JOIN (SELECT lower(brand_name) AS bl, min(division) AS division FROM dim_brands WHERE brand_name IS NOT NULL GROUP BY 1) b
        ON lower(p.brand) = b.bl
      GROUP BY 1)
