, numbered AS (SELECT row_number() OVER () AS id, lc FROM focal WHERE desire_flag),
voiced AS (
    SELECT DISTINCT n.id, t.label FROM numbered n JOIN terms t ON regexp_matches(n.lc, t.rx)
    WHERE t.rule = 'theme' AND t.label IS NOT NULL
),
alone AS (SELECT label, count(*) AS n FROM voiced GROUP BY label),
pairs AS (
    SELECT a.label AS theme_a, b.label AS theme_b, count(*) AS n FROM voiced a JOIN voiced b ON a.id = b.id AND a.label < b.label GROUP BY 1, 2
),
counted AS (
    SELECT theme_a, theme_b, p.n, x.n + y.n - p.n AS e FROM pairs p JOIN alone x ON x.label = theme_a JOIN alone y ON y.label = theme_b
)
SELECT theme_a, theme_b, n AS review_count, e AS either_count, CASE WHEN e <> 0 THEN CAST((2 * CAST(n AS HUGEINT) * 1000 + e) // (2 * CAST(e AS HUGEINT)) AS DOUBLE) / 10 END AS overlap_pct FROM counted
