WITH current_rows AS (
  SELECT country, id, name, brewery_type, state_province, state, city, address_1, address_2, address_3, postal_code, phone, website_url,
         CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
         fetched_at, landed_at
  FROM brewery_landing
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC) = 1
)
SELECT country, count(*) AS breweries,
       count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_matches(phone, '^\s*$')) AS with_phone,
       count(*) FILTER (WHERE website_url IS NOT NULL AND NOT regexp_matches(website_url, '^\s*$')) AS with_website,
       count(*) FILTER (WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                         AND NOT isnan(latitude) AND NOT isnan(longitude)) AS with_coordinates
FROM current_rows GROUP BY country
