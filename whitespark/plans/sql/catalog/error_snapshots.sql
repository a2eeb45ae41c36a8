-- error_snapshots
WITH snaps AS (
    SELECT regexp_extract(file_name, '^([a-z0-9](?:[a-z0-9-]*[a-z0-9])?)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.md$', 1) AS slug,
           CAST(try_strptime(regexp_extract(file_name, '^([a-z0-9](?:[a-z0-9-]*[a-z0-9])?)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.md$', 2), '%Y-%m-%d') AS DATE) AS snapshot_date,
           url, content, CAST(length(content) AS INTEGER) AS n_chars, file_name, arrived_at
    FROM snapshot_files
),
good AS (SELECT * FROM snaps WHERE slug <> '' AND snapshot_date IS NOT NULL)
SELECT slug, snapshot_date,
       CASE WHEN contains(lower(content), 'access denied') THEN 'access denied'
            WHEN contains(lower(content), 'page not found') THEN 'page not found'
            WHEN contains(lower(content), 'you don''t have permission') THEN 'you don''t have permission' END AS marker
FROM good WHERE n_chars >= 100 AND marker IS NOT NULL
