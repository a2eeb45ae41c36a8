SELECT w.desire_category, CAST(w.desire_count AS BIGINT) AS desire_count, c.price_usd,
       w.desire_count / 0.015 AS buyers, w.desire_count / 0.015 * 0.30 AS customers,
       w.desire_count / 0.015 * 0.30 * c.price_usd AS revenue
FROM whitespace_summary w JOIN theme_concepts c ON c.desire_category = w.desire_category
WHERE c.price_usd IS NOT NULL
