SELECT brand_name, desire_category, CAST(desire_count AS BIGINT) AS desire_count,
       CASE WHEN (total) <> 0 THEN CAST((2 * CAST(desire_count * 100 AS HUGEINT) * 10 + (total)) // (2 * CAST(total AS HUGEINT)) AS DOUBLE) / 10 END AS pct_of_all_desires, CASE WHEN (rated) <> 0 THEN CAST((2 * CAST(rsum AS HUGEINT) * 100 + (rated)) // (2 * CAST(rated AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating,
       CAST(neg AS BIGINT) AS negative_review_count, CAST(pc AS BIGINT) AS product_count, CAST(ur AS BIGINT) AS unique_reviewers,
       CASE WHEN rated > 0 THEN CASE WHEN (CAST(total AS HUGEINT) * rated) <> 0 THEN CAST((2 * CAST(CAST(desire_count AS HUGEINT) * (5 * rated - rsum) AS HUGEINT) * 10000 + (CAST(total AS HUGEINT) * rated)) // (2 * CAST(CAST(total AS HUGEINT) * rated AS HUGEINT)) AS DOUBLE) / 10000 END END AS opportunity_score,
       CAST(row_number() OVER (PARTITION BY brand_name ORDER BY
            CASE WHEN rated > 0 THEN CASE WHEN (CAST(total AS HUGEINT) * rated) <> 0 THEN CAST((2 * CAST(CAST(desire_count AS HUGEINT) * (5 * rated - rsum) AS HUGEINT) * 10000 + (CAST(total AS HUGEINT) * rated)) // (2 * CAST(CAST(total AS HUGEINT) * rated AS HUGEINT)) AS DOUBLE) / 10000 END END DESC NULLS LAST,
            desire_count DESC, desire_category) AS INTEGER) AS rank
FROM (SELECT p.brand_name, f.desire_category, count(*) AS desire_count, sum(f.rating) AS rsum, count(f.rating) AS rated,
             count(*) FILTER (WHERE f.sentiment_bucket = 'negative') AS neg, count(DISTINCT f.product_id) AS pc,
             count(DISTINCT f.author_id) AS ur, sum(count(*)) OVER (PARTITION BY p.brand_name) AS total
      FROM fct_reviews f JOIN stg_products p ON f.product_id = p.product_id
      WHERE f.desire_flag AND f.desire_category IS NOT NULL AND p.brand_name IS NOT NULL GROUP BY 1, 2)
