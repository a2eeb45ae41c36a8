SELECT r.desire_category, r.rank, c.concept_name, c.positioning, c.consumer, c.price_tier, c.gap
FROM ranked_themes r LEFT JOIN theme_concepts c ON c.desire_category = r.desire_category
