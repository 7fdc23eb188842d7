WITH silver AS (
  SELECT country, id, name, brewery_type, state_province, state, city, address_1, address_2, address_3, postal_code, phone, website_url,
         CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude
  FROM brewery_landing
),
cities AS (
  SELECT country, state, city, count(*) AS breweries
  FROM silver WHERE country IS NOT NULL AND city IS NOT NULL
  GROUP BY country, state, city
),
ranked AS (
  SELECT c.*, CAST(1 + (SELECT count(*) FROM cities o WHERE o.country = c.country AND o.breweries > c.breweries) AS INTEGER) AS rank
  FROM cities c
)
SELECT * FROM ranked WHERE rank <= 10
