, shoppers AS (SELECT DISTINCT author_id FROM focal WHERE author_id IS NOT NULL),
shared AS (
    SELECT DISTINCT p.brand, f.author_id FROM fct_reviews f JOIN dim_products p USING (product_id) JOIN shoppers USING (author_id)
    WHERE NOT f.is_focal
),
own AS (
    SELECT s.brand, sum(f.rating) AS s, count(f.rating) AS r FROM shared s
    JOIN fct_reviews f ON f.author_id = s.author_id JOIN dim_products p ON p.product_id = f.product_id AND p.brand = s.brand GROUP BY s.brand
),
theirs AS (SELECT s.brand, sum(f.rating) AS fs, count(f.rating) AS fr FROM shared s JOIN focal f USING (author_id) GROUP BY s.brand),
counted AS (SELECT brand, count(*) AS n, (SELECT count(*) FROM shoppers) AS total FROM shared GROUP BY brand)
SELECT brand AS brand_name, n AS shared_reviewers, CASE WHEN total <> 0 THEN CAST((2 * CAST(n AS HUGEINT) * 1000 + total) // (2 * CAST(total AS HUGEINT)) AS DOUBLE) / 10 END AS pct_of_focal_reviewers,
       CASE WHEN fr <> 0 THEN CAST((2 * CAST(fs AS HUGEINT) * 100 + fr) // (2 * CAST(fr AS HUGEINT)) AS DOUBLE) / 100 END AS focal_avg_rating, CASE WHEN r <> 0 THEN CAST((2 * CAST(s AS HUGEINT) * 100 + r) // (2 * CAST(r AS HUGEINT)) AS DOUBLE) / 100 END AS brand_avg_rating
FROM counted JOIN own USING (brand) JOIN theirs USING (brand)
