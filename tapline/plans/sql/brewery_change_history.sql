WITH ordered AS (
  SELECT *, row_number() OVER w AS rn, lag(row(country, id, name, brewery_type, state_province, state, city, street, address_1, address_2, address_3, postal_code, phone, website_url, latitude, longitude)) OVER w AS prev, row(country, id, name, brewery_type, state_province, state, city, street, address_1, address_2, address_3, postal_code, phone, website_url, latitude, longitude) AS cur
  FROM brewery_landing
  WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY fetched_at, landed_at)
),
marked AS (
  SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM cur THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY fetched_at, landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM ordered
),
firsts AS (
  SELECT * FROM marked
  QUALIFY row_number() OVER (PARTITION BY id, version ORDER BY fetched_at, landed_at) = 1
),
versions AS (
  SELECT *, lead(fetched_at) OVER (PARTITION BY id ORDER BY version) AS valid_to FROM firsts
)
SELECT id, CAST(version AS INTEGER) AS version, fetched_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       country, name, brewery_type, state_province, state, city, address_1, address_2, address_3, postal_code, phone, website_url,
       CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude, CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude
FROM versions
