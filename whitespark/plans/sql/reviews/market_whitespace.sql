, themed AS (
    SELECT product_id, author_id, rating, sentiment_bucket, desire_category, coalesce((
        SELECT coalesce(p.market, 'unknown') FROM reviewer_profiles p WHERE p.author_id = f.author_id AND p.valid_from <= f.review_date
        ORDER BY p.valid_from DESC, p.profile_id DESC LIMIT 1), 'unknown') AS market
    FROM fct_reviews f WHERE is_focal AND desire_flag AND desire_category IS NOT NULL
),
counted AS (
    SELECT market, desire_category, count(*) AS n, CAST(sum(rating) AS HUGEINT) AS rsum, CAST(count(rating) AS HUGEINT) AS rated,
           count(*) FILTER (WHERE sentiment_bucket = 'negative') AS negative, count(DISTINCT author_id) AS authors,
           CAST(sum(count(*)) OVER (PARTITION BY market) AS HUGEINT) AS total
    FROM themed GROUP BY market, desire_category
),
scored AS (
    SELECT *, CASE WHEN rated > 0 THEN CAST((2 * n * (5 * rated - rsum) * 10000 + total * rated) // (2 * total * rated) AS DOUBLE) / 10000 END AS score FROM counted
)
SELECT market, s.desire_category, n AS desire_count, CAST((2000 * n + total) // (2 * total) AS DOUBLE) / 10 AS pct_of_all_desires,
       CASE WHEN rated > 0 THEN CAST((200 * rsum + rated) // (2 * rated) AS DOUBLE) / 100 END AS avg_rating, negative AS negative_review_count,
       authors AS unique_reviewers, score AS opportunity_score,
       row_number() OVER (PARTITION BY market ORDER BY score DESC NULLS LAST, n DESC, s.desire_category) AS rank, r.rank AS overall_rank
FROM scored s JOIN ranked_themes r ON r.desire_category = s.desire_category
