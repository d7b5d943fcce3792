-- Epoch milliseconds of each revision time, 0 when it does not parse.
SELECT id, r['id'] AS revision_id,
       coalesce(epoch_ms(try_strptime(regexp_extract(r['timestamp'], '^[ \t]*(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z)', 1),
                                      '%Y-%m-%dT%H:%M:%SZ')), 0) AS millis
FROM (SELECT id, unnest(revision) AS r FROM page_dump)
