SELECT w.desire_category, CAST(w.desire_count AS BIGINT) AS desire_count, k.total_reviews,
       CASE WHEN (k.total_reviews) <> 0 THEN CAST((2 * CAST(w.desire_count * 100 AS HUGEINT) * 10 + (k.total_reviews)) // (2 * CAST(k.total_reviews AS HUGEINT)) AS DOUBLE) / 10 END AS review_share
FROM whitespace_summary w, brand_kpis k
