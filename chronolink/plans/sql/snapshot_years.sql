-- Distinct parseable revision years from 2000 to 2018, ascending.
SELECT DISTINCT CAST(y AS INTEGER) AS snapshot_year
FROM (SELECT year(try_strptime(regexp_extract(r['timestamp'], '^[ \t]*(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z)', 1),
                               '%Y-%m-%dT%H:%M:%SZ')) AS y
      FROM (SELECT unnest(revision) AS r FROM page_dump))
WHERE y BETWEEN 2000 AND 2018
ORDER BY 1
