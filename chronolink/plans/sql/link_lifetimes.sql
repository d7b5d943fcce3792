-- Lifetime of each page-to-page link, computed from the page dump alone:
-- snapshot = each page's newest revision up to the year, links = pipe-split
-- insides of [[...]] made of ASCII word characters, white space and pipes,
-- resolved to pages of the same year by lower-cased title, self-links dropped.
WITH revs AS (
  SELECT id, title, r['id'] AS revision_id, r['text']['_VALUE'] AS text,
         try_strptime(regexp_extract(r['timestamp'], '^[ \t]*(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z)', 1),
                      '%Y-%m-%dT%H:%M:%SZ') AS rts
  FROM (SELECT id, title, unnest(revision) AS r FROM page_dump)
), dated AS (
  SELECT *, year(rts) AS y FROM revs WHERE rts IS NOT NULL AND year(rts) <= 2018
), years AS (
  SELECT DISTINCT y AS snapshot_year FROM dated WHERE y >= 2000
), snap AS (
  SELECT snapshot_year, id, title, text FROM (
    SELECT s.snapshot_year, d.id, d.title, d.text,
           row_number() OVER (PARTITION BY s.snapshot_year, d.id, d.title
                              ORDER BY d.rts DESC, d.revision_id DESC) AS rn
    FROM years s JOIN dated d ON d.y <= s.snapshot_year)
  WHERE rn = 1
), inside AS (
  SELECT snapshot_year, id,
         regexp_replace(unnest(regexp_extract_all(coalesce(text, ''), '\[\[([A-Za-z0-9_| \t\n\x0B\f\r]+)\]\]', 1)),
                        '\|+$', '') AS m
  FROM snap
), links AS (
  SELECT DISTINCT snapshot_year, id, link
  FROM (SELECT snapshot_year, id, unnest(string_split(m, '|')) AS link FROM inside WHERE m <> '')
)
SELECT l.id AS src, t.id AS dst, min(l.snapshot_year) AS first_year, max(l.snapshot_year) AS last_year,
       count(DISTINCT l.snapshot_year) AS years_present
FROM links l JOIN snap t ON t.snapshot_year = l.snapshot_year AND lower(t.title) = lower(l.link)
WHERE l.id <> t.id
GROUP BY l.id, t.id
