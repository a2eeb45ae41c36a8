-- Tables that the queries in reviews/ build on; each of them follows this text.
WITH conformed AS (
    SELECT nullif(author_id, '') AS author_id, rating, nullif(is_recommended, '') AS is_recommended,
           substr(nullif(review_text, ''), 1, 5000) AS review_text,
           substr(nullif(review_title, ''), 1, 500) AS review_title,
           nullif(skin_tone, '') AS skin_tone, nullif(skin_type, '') AS skin_type,
           nullif(product_id, '') AS product_id, substr(nullif(product_name, ''), 1, 500) AS product_name,
           nullif(brand_name, '') AS brand_name, price_usd, nullif(submission_time, '') AS submission_time
    FROM review_feed
),
dedup AS (
    SELECT *, row_number() OVER (
        PARTITION BY author_id, product_id, submission_time, review_text
        ORDER BY rating ASC NULLS FIRST, is_recommended ASC NULLS FIRST, review_title ASC NULLS FIRST,
                 skin_tone ASC NULLS FIRST, skin_type ASC NULLS FIRST) AS rn
    FROM conformed
),
stg_reviews AS (
    SELECT md5(coalesce(author_id, '') || coalesce(product_id, '') || coalesce(submission_time, '')
               || coalesce(review_text, '')) AS review_id,
           product_id, author_id, rating,
           CASE WHEN regexp_matches(submission_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
                THEN CAST(try_strptime(substr(submission_time, 1, 10), '%Y-%m-%d') AS DATE) END AS review_date,
           coalesce(upper(is_recommended) IN ('TRUE', '1', '1.0'), false) AS is_recommended,
           review_title, review_text, skin_tone, skin_type
    FROM dedup WHERE rn = 1
),
stg_products AS (
    SELECT product_id, product_name, brand_name, price_usd,
           CASE WHEN price_usd < 25 THEN 'budget' WHEN price_usd BETWEEN 25 AND 50 THEN 'mid'
                ELSE 'premium' END AS price_tier
    FROM (SELECT *, row_number() OVER (
              PARTITION BY product_id
              ORDER BY submission_time DESC NULLS FIRST, product_name DESC NULLS FIRST,
                       brand_name DESC NULLS FIRST, price_usd DESC NULLS FIRST) AS rn
          FROM conformed)
    WHERE rn = 1
),
terms AS (
    SELECT term_id, rule, label, priority, term, replace(term, '.', '[^\n]') AS rx FROM rule_terms
),
joined AS (
    SELECT r.*, lower(p.brand_name) IN ('lumièra', 'lumiera') AS is_focal, lower(r.review_text) AS lc
    FROM stg_reviews r JOIN stg_products p ON r.product_id = p.product_id
),
fct_reviews AS (
    SELECT review_id, product_id, author_id, rating, review_date, is_recommended, review_title, review_text,
           skin_tone, skin_type, is_focal,
           CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral' ELSE 'negative' END AS sentiment_bucket,
           coalesce(rating <= 2, false) OR EXISTS (
               SELECT 1 FROM terms t WHERE t.rule = 'complaint' AND regexp_matches(j.lc, t.rx)) AS complaint_flag,
           EXISTS (SELECT 1 FROM terms t WHERE t.rule = 'desire' AND regexp_matches(j.lc, t.rx)) AS desire_flag,
           (SELECT t.label FROM terms t WHERE t.rule = 'theme' AND regexp_matches(j.lc, t.rx)
            ORDER BY t.priority, t.label LIMIT 1) AS desire_category,
           lc
    FROM joined j
),
dim_products AS (
    SELECT product_id, product_name, brand_name AS brand, price_usd, price_tier,
           CASE WHEN lower(brand_name) IN ('lumièra', 'lumiera') THEN 'Luxe' ELSE 'Consumer Products' END AS division
    FROM stg_products
),
dim_brands AS (
    SELECT md5(b.brand_name) AS brand_id, b.brand_name, coalesce(d.division, 'Consumer Products') AS division
    FROM (SELECT DISTINCT brand_name FROM stg_products) b
    LEFT JOIN brand_divisions d ON d.brand_lower = lower(b.brand_name)
),
whitespace_summary AS (
    SELECT desire_category, desire_count,
           CASE WHEN (total) <> 0 THEN CAST((2 * CAST(desire_count * 100 AS HUGEINT) * 10 + (total)) // (2 * CAST(total AS HUGEINT)) AS DOUBLE) / 10 END AS pct_of_all_desires,
           CASE WHEN (rated) <> 0 THEN CAST((2 * CAST(rsum AS HUGEINT) * 100 + (rated)) // (2 * CAST(rated AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating,
           negative_review_count, product_count, unique_reviewers,
           CASE WHEN rated > 0 THEN CASE WHEN (CAST(total AS HUGEINT) * rated) <> 0 THEN CAST((2 * CAST(CAST(desire_count AS HUGEINT) * (5 * rated - rsum) AS HUGEINT) * 10000 + (CAST(total AS HUGEINT) * rated)) // (2 * CAST(CAST(total AS HUGEINT) * rated AS HUGEINT)) AS DOUBLE) / 10000 END END AS opportunity_score
    FROM (SELECT desire_category, count(*) AS desire_count, sum(rating) AS rsum, count(rating) AS rated,
                 count(*) FILTER (WHERE sentiment_bucket = 'negative') AS negative_review_count,
                 count(DISTINCT product_id) AS product_count, count(DISTINCT author_id) AS unique_reviewers,
                 sum(count(*)) OVER () AS total
          FROM fct_reviews WHERE is_focal AND desire_flag AND desire_category IS NOT NULL
          GROUP BY desire_category)
),
ranked_themes AS (
    SELECT *, CAST(row_number() OVER (ORDER BY opportunity_score DESC NULLS LAST, desire_count DESC,
                                      desire_category) AS INTEGER) AS rank
    FROM whitespace_summary
),
focal AS (SELECT * FROM fct_reviews WHERE is_focal),
brand_kpis AS (
    SELECT CAST(count(*) AS BIGINT) AS total_reviews, CASE WHEN (count(rating)) <> 0 THEN CAST((2 * CAST(sum(rating) AS HUGEINT) * 100 + (count(rating))) // (2 * CAST(count(rating) AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating,
           CASE WHEN (count(*)) <> 0 THEN CAST((2 * CAST(count(*) FILTER (WHERE desire_flag) * 100 AS HUGEINT) * 10 + (count(*))) // (2 * CAST(count(*) AS HUGEINT)) AS DOUBLE) / 10 END AS desire_rate,
           CAST(count(*) FILTER (WHERE desire_flag) AS BIGINT) AS desire_count
    FROM focal
),
benchmarks AS (
    SELECT p.brand AS brand_name, min(b.division) AS division, lower(p.brand) IN ('lumièra', 'lumiera') AS is_focal,
           CAST(count(*) AS BIGINT) AS review_count, sum(f.rating) AS rsum, count(f.rating) AS rated,
           count(*) FILTER (WHERE f.is_recommended) AS rec, count(*) FILTER (WHERE f.desire_flag) AS des,
           count(*) FILTER (WHERE f.complaint_flag) AS com, CAST(count(DISTINCT f.product_id) AS BIGINT) AS product_count
    FROM fct_reviews f JOIN dim_products p ON f.product_id = p.product_id
    JOIN (SELECT lower(brand_name) AS bl, min(division) AS division FROM dim_brands
          WHERE brand_name IS NOT NULL GROUP BY 1) b ON lower(p.brand) = b.bl
    WHERE p.brand IS NOT NULL
    GROUP BY p.brand
    HAVING count(*) >= 50
),
competitor_benchmarks AS (
    SELECT brand_name, division, is_focal, review_count, CASE WHEN (rated) <> 0 THEN CAST((2 * CAST(rsum AS HUGEINT) * 100 + (rated)) // (2 * CAST(rated AS HUGEINT)) AS DOUBLE) / 100 END AS avg_rating,
           CASE WHEN (review_count) <> 0 THEN CAST((2 * CAST(rec * 100 AS HUGEINT) * 10 + (review_count)) // (2 * CAST(review_count AS HUGEINT)) AS DOUBLE) / 10 END AS pct_recommended, CASE WHEN (review_count) <> 0 THEN CAST((2 * CAST(des * 100 AS HUGEINT) * 10 + (review_count)) // (2 * CAST(review_count AS HUGEINT)) AS DOUBLE) / 10 END AS desire_rate, CASE WHEN (review_count) <> 0 THEN CAST((2 * CAST(com * 100 AS HUGEINT) * 10 + (review_count)) // (2 * CAST(review_count AS HUGEINT)) AS DOUBLE) / 10 END AS complaint_rate, product_count,
           CAST(row_number() OVER (ORDER BY review_count DESC, brand_name) AS INTEGER) AS rank
    FROM benchmarks
)
