SELECT review_id, desire_category, rating, review_text, score FROM (
    SELECT f.review_id, f.desire_category, f.rating, f.review_text,
           CAST((SELECT count(DISTINCT t.term) FROM rule_terms t
                 WHERE t.rule = 'quote' AND t.label = f.desire_category AND contains(f.lc, t.term)) AS INTEGER) AS score
    FROM focal f WHERE f.desire_flag AND f.review_text IS NOT NULL AND f.desire_category IS NOT NULL)
WHERE score >= 1
