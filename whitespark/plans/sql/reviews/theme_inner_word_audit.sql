, strict AS (
    SELECT f.*, (SELECT t.label FROM terms t WHERE t.rule = 'theme' AND regexp_matches(f.lc, '(^|[^\p{L}\p{N}])' || t.rx)
                 ORDER BY t.priority, t.label LIMIT 1) AS strict_theme,
           EXISTS (SELECT 1 FROM terms t WHERE t.rule = 'desire' AND regexp_matches(f.lc, '(^|[^\p{L}\p{N}])' || t.rx)) AS strict_desire
    FROM fct_reviews f
)
SELECT desire_category AS theme, strict_theme, count(*) AS review_count, count(*) FILTER (WHERE is_focal) AS focal_count,
       count(*) FILTER (WHERE desire_flag) AS desire_count, count(*) FILTER (WHERE strict_desire) AS strict_desire_count
FROM strict GROUP BY desire_category, strict_theme
