SELECT t.term_id, t.rule, t.label, t.term,
       CAST(count(f.review_id) AS BIGINT) AS reviews, CAST(count(f.review_id) FILTER (WHERE f.is_focal) AS BIGINT) AS focal_reviews
FROM terms t LEFT JOIN fct_reviews f ON regexp_matches(f.lc, t.rx)
WHERE t.rule IN ('complaint', 'desire', 'theme')
GROUP BY t.term_id, t.rule, t.label, t.term
