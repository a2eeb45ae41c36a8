, cat AS (
    SELECT row_number() OVER () AS line_key, lower(content) AS lc
    FROM catalog_lines WHERE content IS NOT NULL AND trim(content, ' ') <> ''
),
labels AS (SELECT DISTINCT label AS desire_category FROM rule_terms WHERE rule = 'theme' AND label IS NOT NULL),
mentions AS (
    SELECT t.label AS desire_category, count(DISTINCT c.line_key) AS m
    FROM cat c JOIN terms t ON t.rule = 'theme' AND regexp_matches(c.lc, t.rx)
    GROUP BY t.label
)
SELECT l.desire_category, CAST(coalesce(w.desire_count, 0) AS BIGINT) AS desire_count,
       CAST(coalesce(m.m, 0) AS BIGINT) AS catalog_mentions, coalesce(m.m, 0) = 0 AS is_gap,
       CAST(row_number() OVER (ORDER BY coalesce(w.desire_count, 0) DESC, l.desire_category) AS INTEGER) AS demand_rank
FROM labels l LEFT JOIN whitespace_summary w ON w.desire_category = l.desire_category
LEFT JOIN mentions m ON m.desire_category = l.desire_category
