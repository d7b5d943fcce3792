-- Revision elements per UTC revision year; NULL for times that do not parse.
SELECT CAST(year(try_strptime(regexp_extract(r['timestamp'], '^[ \t]*(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z)', 1),
                              '%Y-%m-%dT%H:%M:%SZ')) AS INTEGER) AS revision_year,
       count(*) AS count
FROM (SELECT unnest(revision) AS r FROM page_dump)
GROUP BY 1
ORDER BY 1
