, peers AS (
    SELECT * FROM competitor_benchmarks WHERE NOT is_focal
    QUALIFY row_number() OVER (ORDER BY review_count DESC, brand_name) <= 5
),
peer_set AS (
    SELECT brand_name, division, is_focal, review_count, avg_rating, desire_rate, complaint_rate
    FROM competitor_benchmarks WHERE is_focal
    UNION ALL
    SELECT brand_name, division, is_focal, review_count, avg_rating, desire_rate, complaint_rate FROM peers
)
SELECT brand_name, avg_rating, complaint_rate,
       CAST(row_number() OVER (ORDER BY avg_rating ASC NULLS LAST, brand_name) AS INTEGER) AS rating_position,
       CAST(row_number() OVER (ORDER BY complaint_rate ASC NULLS LAST, brand_name) AS INTEGER) AS complaint_position
FROM peer_set
