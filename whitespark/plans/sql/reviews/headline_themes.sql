SELECT * FROM (
    SELECT 'top_volume' AS headline, desire_category, CAST(desire_count AS BIGINT) AS desire_count, avg_rating
    FROM whitespace_summary ORDER BY desire_count DESC, desire_category LIMIT 1)
UNION ALL SELECT * FROM (
    SELECT 'top_frustration', desire_category, CAST(desire_count AS BIGINT), avg_rating
    FROM whitespace_summary ORDER BY avg_rating ASC NULLS LAST, desire_count DESC, desire_category LIMIT 1)
