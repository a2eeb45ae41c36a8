-- stg_catalog
SELECT CAST(line_number AS INTEGER) AS line_number, source AS source_name, url AS source_url,
       content AS content_text, CAST(length(content) AS INTEGER) AS content_length
FROM catalog_lines WHERE content IS NOT NULL AND trim(content, ' ') <> ''
