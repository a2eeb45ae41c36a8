, per AS (
    SELECT f.product_id, count(*) AS n, sum(f.rating) AS rsum, count(f.rating) AS rated,
           count(*) FILTER (WHERE f.is_recommended) AS rec, count(*) FILTER (WHERE f.desire_flag) AS des,
           count(*) FILTER (WHERE f.complaint_flag) AS com
    FROM focal f GROUP BY f.product_id HAVING count(*) >= 5
),
top AS (
    SELECT product_id, desire_category FROM (
        SELECT product_id, desire_category, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, desire_category) AS rn
        FROM focal WHERE desire_category IS NOT NULL GROUP BY product_id, desire_category) WHERE rn = 1
),
scored AS (
    SELECT per.product_id, d.product_name, d.price_usd, d.price_tier, CAST(n AS BIGINT) AS review_count,
           CASE WHEN (rated) <> 0 THEN CAST((2 * CAST(rsum AS HUGEINT) * 100 + (rated)) // (2 * CAST(rated AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating, CASE WHEN (n) <> 0 THEN CAST((2 * CAST(rec * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS pct_recommended,
           CAST(des AS BIGINT) AS desire_count, CAST(com AS BIGINT) AS complaint_count,
           CASE WHEN (n) <> 0 THEN CAST((2 * CAST(des * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS desire_rate, CASE WHEN (n) <> 0 THEN CAST((2 * CAST(com * 100 AS HUGEINT) * 10 + (n)) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS complaint_rate,
           CASE WHEN (CAST(n AS HUGEINT) * n) <> 0 THEN CAST((2 * CAST(CAST(des AS HUGEINT) * com * 100 AS HUGEINT) * 10000 + (CAST(n AS HUGEINT) * n)) // (2 * CAST(CAST(n AS HUGEINT) * n AS HUGEINT)) AS DOUBLE) / 10000 END AS whitespace_score,
           top.desire_category AS top_desire_category
    FROM per JOIN dim_products d ON per.product_id = d.product_id
    LEFT JOIN top ON top.product_id = per.product_id
)
SELECT *, CAST(row_number() OVER (ORDER BY whitespace_score DESC NULLS LAST, review_count DESC, product_id) AS INTEGER) AS rank
FROM scored
