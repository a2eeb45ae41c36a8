-- snapshot_lines
WITH snaps AS (
    SELECT regexp_extract(file_name, '^([a-z0-9](?:[a-z0-9-]*[a-z0-9])?)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.md$', 1) AS slug,
           CAST(try_strptime(regexp_extract(file_name, '^([a-z0-9](?:[a-z0-9-]*[a-z0-9])?)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.md$', 2), '%Y-%m-%d') AS DATE) AS snapshot_date,
           url, content, CAST(length(content) AS INTEGER) AS n_chars, file_name, arrived_at
    FROM snapshot_files
),
good AS (SELECT * FROM snaps WHERE slug <> '' AND snapshot_date IS NOT NULL)
SELECT slug, snapshot_date, url, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_number, unnest(parts) AS content
FROM (SELECT slug, snapshot_date, url, string_split(content, chr(10)) AS parts FROM good)
