SELECT brand_name, division, is_focal, review_count, avg_rating, pct_recommended, desire_rate, complaint_rate,
       product_count, CAST(row_number() OVER (ORDER BY review_count DESC, brand_name) AS INTEGER) AS peer_rank
FROM competitor_benchmarks WHERE NOT is_focal
QUALIFY row_number() OVER (ORDER BY review_count DESC, brand_name) <= 5
