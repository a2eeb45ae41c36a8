, branded AS (
    SELECT f.author_id, f.review_date AS day, p.brand, f.is_focal, CASE WHEN f.desire_flag THEN f.desire_category END AS theme
    FROM fct_reviews f JOIN dim_products p USING (product_id)
    WHERE f.author_id IS NOT NULL AND f.review_date IS NOT NULL AND p.brand IS NOT NULL
),
starts AS (
    SELECT author_id, theme, min(day) AS day FROM branded WHERE is_focal AND theme IS NOT NULL GROUP BY ALL
    UNION ALL SELECT author_id, '(any)', min(day) FROM branded WHERE is_focal GROUP BY ALL
),
later AS (SELECT s.author_id, s.theme, min(b.day) AS day FROM starts s JOIN branded b ON b.author_id = s.author_id AND b.day > s.day GROUP BY ALL),
moved AS (SELECT l.theme, b.brand, count(DISTINCT l.author_id) AS n FROM later l JOIN branded b USING (author_id, day) GROUP BY ALL),
sizes AS (SELECT theme, count(*) AS total FROM starts GROUP BY ALL),
shares AS (SELECT theme, brand, n, total, CAST((2000 * n + total) // (2 * total) AS DOUBLE) / 10 AS pct FROM moved JOIN sizes USING (theme))
SELECT s.theme AS desire_category, s.brand AS next_brand, lower(s.brand) IN ('lumièra', 'lumiera') AS is_focal, s.total AS reviewers, s.n AS movers,
       s.pct AS move_pct, coalesce(u.pct, 0) AS usual_pct
FROM shares s LEFT JOIN shares u ON u.theme = '(any)' AND u.brand = s.brand WHERE s.theme <> '(any)'
