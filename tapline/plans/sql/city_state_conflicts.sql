SELECT country, city, count(DISTINCT state) AS states, count(*) AS rows
FROM brewery_landing
WHERE country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
GROUP BY country, city
HAVING count(DISTINCT state) >= 2
