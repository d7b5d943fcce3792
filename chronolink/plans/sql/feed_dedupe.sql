-- One row per delivered revision with its first arrival and delivery count.
SELECT revision_id, max(page_id) AS page_id, max(title) AS title, max(ts) AS ts, max(text) AS text,
       min(arrived_at) AS first_arrived_at, count(*) AS deliveries
FROM revision_feed
GROUP BY revision_id
