SELECT review_month, desire_category, CAST(n AS BIGINT) AS desire_count, CASE WHEN (rated) <> 0 THEN CAST((2 * CAST(rsum AS HUGEINT) * 100 + (rated)) // (2 * CAST(rated AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating,
       CASE WHEN (month_total) <> 0 THEN CAST((2 * CAST(n * 100 AS HUGEINT) * 10 + (month_total)) // (2 * CAST(month_total AS HUGEINT)) AS DOUBLE) / 10 END AS share_of_month
FROM (SELECT CAST(date_trunc('month', review_date) AS DATE) AS review_month, desire_category, count(*) AS n,
             sum(rating) AS rsum, count(rating) AS rated,
             sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', review_date) AS DATE)) AS month_total
      FROM focal WHERE desire_flag AND desire_category IS NOT NULL AND review_date IS NOT NULL
      GROUP BY 1, 2)
