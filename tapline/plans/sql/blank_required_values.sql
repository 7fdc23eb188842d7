WITH vals AS (
  SELECT 'country' AS field, country AS value FROM brewery_landing WHERE country IS NOT NULL
  UNION ALL
  SELECT 'id' AS field, id AS value FROM brewery_landing WHERE id IS NOT NULL
  UNION ALL
  SELECT 'state' AS field, state AS value FROM brewery_landing WHERE state IS NOT NULL
  UNION ALL
  SELECT 'city' AS field, city AS value FROM brewery_landing WHERE city IS NOT NULL
  UNION ALL
  SELECT 'brewery_type' AS field, brewery_type AS value FROM brewery_landing WHERE brewery_type IS NOT NULL
)
SELECT field,
       CASE WHEN regexp_matches(value, '^\s*$') THEN 'empty' ELSE 'padded' END AS issue,
       value, count(*) AS rows
FROM vals
WHERE regexp_matches(value, '^\s*$') OR regexp_matches(value, '^\s|\s$')
GROUP BY 1, 2, 3
