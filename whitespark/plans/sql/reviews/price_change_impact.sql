, priced AS (
    SELECT product_id, CAST(try_strptime(substr(submission_time, 1, 10), '%Y-%m-%d') AS DATE) AS day, max(price_usd) AS price
    FROM conformed WHERE product_id IS NOT NULL AND price_usd IS NOT NULL AND regexp_matches(submission_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
    GROUP BY ALL
),
steps AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY day) AS old FROM priced WHERE day IS NOT NULL),
changes AS (
    SELECT *, lag(day) OVER w AS previous, lead(day) OVER w AS following FROM steps WHERE old <> price WINDOW w AS (PARTITION BY product_id ORDER BY day)
),
talked AS (
    SELECT product_id, review_date, rating,
           EXISTS (SELECT 1 FROM terms t WHERE t.rule = 'theme' AND t.label = 'Price & Value' AND regexp_matches(lc, t.rx)) AS talk
    FROM fct_reviews WHERE review_date IS NOT NULL
),
sides AS (
    SELECT c.product_id, c.day, c.old, c.price, count(*) FILTER (WHERE review_date < day) AS n0, count(*) FILTER (WHERE review_date >= day) AS n1,
           sum(rating) FILTER (WHERE review_date < day) AS s0, sum(rating) FILTER (WHERE review_date >= day) AS s1,
           count(rating) FILTER (WHERE review_date < day) AS r0, count(rating) FILTER (WHERE review_date >= day) AS r1,
           count(*) FILTER (WHERE talk AND review_date < day) AS t0, count(*) FILTER (WHERE talk AND review_date >= day) AS t1
    FROM changes c LEFT JOIN talked f ON f.product_id = c.product_id AND (previous IS NULL OR review_date >= previous)
        AND (following IS NULL OR review_date < following)
    GROUP BY ALL
)
SELECT product_id, day AS change_date, old AS old_price, price AS new_price, n0 AS reviews_before, n1 AS reviews_after,
       CASE WHEN r0 > 0 THEN CAST((200 * s0 + r0) // (2 * r0) AS DOUBLE) / 100 END AS rating_before,
       CASE WHEN r1 > 0 THEN CAST((200 * s1 + r1) // (2 * r1) AS DOUBLE) / 100 END AS rating_after,
       CASE WHEN n0 > 0 THEN CAST((2000 * t0 + n0) // (2 * n0) AS DOUBLE) / 10 END AS price_talk_before,
       CASE WHEN n1 > 0 THEN CAST((2000 * t1 + n1) // (2 * n1) AS DOUBLE) / 10 END AS price_talk_after
FROM sides
