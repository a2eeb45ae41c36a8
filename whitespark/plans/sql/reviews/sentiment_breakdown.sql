SELECT s.sentiment, CAST(coalesce(sum(f.n), 0) AS BIGINT) AS review_count
FROM (VALUES ('positive'), ('neutral'), ('negative')) s(sentiment)
LEFT JOIN (SELECT CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral' WHEN rating <= 2 THEN 'negative' END AS sentiment,
                  count(*) AS n FROM focal GROUP BY 1) f ON f.sentiment = s.sentiment
GROUP BY s.sentiment
