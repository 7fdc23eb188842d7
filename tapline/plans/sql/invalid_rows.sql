WITH silver AS (
  SELECT country, id, name, brewery_type, state_province, state, city, address_1, address_2, address_3, postal_code, phone, website_url,
         CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude
  FROM brewery_landing
)
SELECT *, list_filter([CASE WHEN country IS NULL THEN 'country' END, CASE WHEN id IS NULL THEN 'id' END, CASE WHEN state IS NULL THEN 'state' END, CASE WHEN city IS NULL THEN 'city' END, CASE WHEN brewery_type IS NULL THEN 'brewery_type' END], lambda x: x IS NOT NULL) AS missing
FROM silver
WHERE country IS NULL OR id IS NULL OR state IS NULL OR city IS NULL OR brewery_type IS NULL
