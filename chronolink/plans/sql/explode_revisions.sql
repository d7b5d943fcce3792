-- One row per revision element of the nested page dump.
SELECT id, title, r['id'] AS revision_id, r['timestamp'] AS ts, r['text']['_VALUE'] AS text
FROM (SELECT id, title, unnest(revision) AS r FROM page_dump)
