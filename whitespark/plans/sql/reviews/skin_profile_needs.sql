, rows_ AS (
    SELECT 'skin_type' AS attribute, lower(trim(skin_type, ' ')) AS profile, desire_category, rating
    FROM focal WHERE desire_flag AND desire_category IS NOT NULL
    UNION ALL
    SELECT 'skin_tone', lower(trim(skin_tone, ' ')), desire_category, rating
    FROM focal WHERE desire_flag AND desire_category IS NOT NULL
),
counted AS (
    SELECT attribute, profile, desire_category, count(*) AS n, sum(rating) AS s, count(rating) AS r,
           sum(count(*)) OVER (PARTITION BY attribute, profile) AS total
    FROM rows_ WHERE profile <> '' GROUP BY attribute, profile, desire_category
)
SELECT attribute, profile, desire_category, n AS desire_count, CASE WHEN r <> 0 THEN CAST((2 * CAST(s AS HUGEINT) * 100 + r) // (2 * CAST(r AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating,
       CASE WHEN total <> 0 THEN CAST((2 * CAST(n AS HUGEINT) * 1000 + total) // (2 * CAST(total AS HUGEINT)) AS DOUBLE) / 10 END AS profile_share, pct_of_all_desires AS overall_share
FROM counted JOIN whitespace_summary USING (desire_category)
