WITH silver AS (
  SELECT country, id, name, brewery_type, state_province, state, city, address_1, address_2, address_3, postal_code, phone, website_url,
         CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude
  FROM brewery_landing
)
SELECT 'country' AS field, count(*) FILTER (WHERE country IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'id' AS field, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'state' AS field, count(*) FILTER (WHERE state IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'city' AS field, count(*) FILTER (WHERE city IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'brewery_type' AS field, count(*) FILTER (WHERE brewery_type IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'any' AS field, count(*) FILTER (WHERE country IS NULL OR id IS NULL OR state IS NULL OR city IS NULL OR brewery_type IS NULL) AS null_rows FROM silver
