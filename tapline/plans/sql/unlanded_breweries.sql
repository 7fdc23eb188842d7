SELECT id, min(listed_at) AS first_listed, max(listed_at) AS last_listed, count(DISTINCT listed_at) AS listings
FROM directory_listing
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM brewery_landing WHERE id IS NOT NULL)
GROUP BY id
