-- search_evidence
WITH cat AS (
    SELECT CAST(line_number AS INTEGER) AS line_number, source AS source_name, url AS source_url, content AS content_text
    FROM catalog_lines WHERE content IS NOT NULL AND trim(content, ' ') <> ''
),
wanted AS (SELECT DISTINCT term FROM rule_terms WHERE rule = 'theme' AND label = 'SPF & Sun Protection'),
scored AS (
    SELECT c.*, (SELECT count(*) FROM wanted w WHERE contains(lower(c.content_text), w.term)) AS score FROM cat c
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, source_name, line_number, content_text) AS INTEGER) AS position,
       source_name, source_url, line_number, content_text, CAST(score AS INTEGER) AS score
FROM scored WHERE score > 0
ORDER BY position LIMIT 10
