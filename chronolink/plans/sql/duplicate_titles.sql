-- Lower-cased titles held by more than one page row.
SELECT lower(title) AS name, count(*) AS count
FROM page_dump
GROUP BY 1
HAVING count(*) > 1
