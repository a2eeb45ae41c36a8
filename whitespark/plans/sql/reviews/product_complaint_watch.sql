, monthly AS (
    SELECT product_id, CAST(date_trunc('month', review_date) AS DATE) AS m, count(*) AS n, count(*) FILTER (WHERE complaint_flag) AS c
    FROM fct_reviews WHERE review_date IS NOT NULL GROUP BY 1, 2
),
compared AS (
    SELECT a.product_id, a.m, a.n, a.c, coalesce(sum(b.n), 0) AS pn, sum(b.c) AS pc
    FROM monthly a LEFT JOIN monthly b ON a.product_id = b.product_id AND b.m < a.m AND b.m >= a.m - INTERVAL 12 MONTH
    GROUP BY ALL
),
rates AS (SELECT *, CASE WHEN n <> 0 THEN CAST((2 * CAST(c AS HUGEINT) * 1000 + n) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS rate, CASE WHEN pn <> 0 THEN CAST((2 * CAST(pc AS HUGEINT) * 1000 + pn) // (2 * CAST(pn AS HUGEINT)) AS DOUBLE) / 10 END AS prior FROM compared)
SELECT product_id, m AS review_month, n AS review_count, rate AS complaint_rate, CAST(pn AS BIGINT) AS prior_reviews,
       prior AS prior_complaint_rate, round(rate - prior, 1) AS rate_change
FROM rates
