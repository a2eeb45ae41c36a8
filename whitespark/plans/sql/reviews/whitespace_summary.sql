SELECT desire_category, CAST(desire_count AS BIGINT) AS desire_count, pct_of_all_desires, avg_rating, CAST(negative_review_count AS BIGINT) AS negative_review_count, CAST(product_count AS BIGINT) AS product_count, CAST(unique_reviewers AS BIGINT) AS unique_reviewers, opportunity_score, rank FROM ranked_themes
