SELECT * , CAST(row_number() OVER (ORDER BY review_month) AS INTEGER) AS position FROM (SELECT review_month, CAST(n AS BIGINT) AS review_count, CASE WHEN (rated) <> 0 THEN CAST((2 * CAST(rsum AS HUGEINT) * 100 + (rated)) // (2 * CAST(rated AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating,
       CAST(des AS BIGINT) AS desire_count, CAST(com AS BIGINT) AS complaint_count,
       CASE WHEN (n) <> 0 THEN CAST((2 * CAST(des * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS desire_rate, CASE WHEN (n) <> 0 THEN CAST((2 * CAST(pos * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS positive_rate,
       CASE WHEN (n) <> 0 THEN CAST((2 * CAST(neg * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS negative_rate
FROM (SELECT CAST(date_trunc('month', review_date) AS DATE) AS review_month, count(*) AS n, sum(rating) AS rsum,
             count(rating) AS rated, count(*) FILTER (WHERE desire_flag) AS des,
             count(*) FILTER (WHERE complaint_flag) AS com,
             count(*) FILTER (WHERE sentiment_bucket = 'positive') AS pos,
             count(*) FILTER (WHERE sentiment_bucket = 'negative') AS neg
      FROM focal WHERE review_date IS NOT NULL GROUP BY 1)) WHERE review_count >= 10 QUALIFY true
