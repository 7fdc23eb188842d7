WITH vals AS (
  SELECT country, 'country' AS field, country AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'id' AS field, id AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'name' AS field, name AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'brewery_type' AS field, brewery_type AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'state_province' AS field, state_province AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'state' AS field, state AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'city' AS field, city AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'street' AS field, street AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'address_1' AS field, address_1 AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'address_2' AS field, address_2 AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'address_3' AS field, address_3 AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'postal_code' AS field, postal_code AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'phone' AS field, phone AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'website_url' AS field, website_url AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'latitude' AS field, latitude AS value FROM brewery_landing
  UNION ALL
  SELECT country, 'longitude' AS field, longitude AS value FROM brewery_landing
)
SELECT country, field, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_matches(value, '^\s*$')) AS blanks,
       count(DISTINCT value) AS distinct_values
FROM vals GROUP BY country, field
