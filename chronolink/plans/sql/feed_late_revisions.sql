-- Feed revisions dated in a year before the UTC year of their first arrival.
WITH d AS (
  SELECT revision_id, max(page_id) AS page_id, max(ts) AS ts, min(arrived_at) AS first_arrived_at
  FROM revision_feed GROUP BY revision_id
), p AS (
  SELECT *, try_strptime(regexp_extract(ts, '^[ \t]*(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z)', 1),
                         '%Y-%m-%dT%H:%M:%SZ') AS rts
  FROM d
)
SELECT revision_id, page_id, CAST(year(rts) AS INTEGER) AS revision_year,
       CAST(year(timezone('UTC', first_arrived_at)) AS INTEGER) AS arrival_year,
       CAST(floor((epoch_us(first_arrived_at) - epoch_us(rts)) / 86400000000) AS BIGINT) AS delay_days
FROM p
WHERE rts IS NOT NULL AND year(rts) < year(timezone('UTC', first_arrived_at))
