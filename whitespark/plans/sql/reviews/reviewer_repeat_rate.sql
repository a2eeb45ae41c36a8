, repeaters AS (
    SELECT author_id FROM focal WHERE author_id IS NOT NULL GROUP BY author_id HAVING count(DISTINCT product_id) >= 2
),
counted AS (
    SELECT desire_category, count(DISTINCT author_id) AS n,
           count(DISTINCT author_id) FILTER (WHERE author_id IN (SELECT author_id FROM repeaters)) AS r
    FROM focal WHERE desire_flag AND desire_category IS NOT NULL AND author_id IS NOT NULL GROUP BY desire_category
)
SELECT desire_category, n AS reviewers, r AS repeat_reviewers, CASE WHEN n <> 0 THEN CAST((2 * CAST(r AS HUGEINT) * 1000 + n) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 10 END AS repeat_rate FROM counted
