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
),
typed AS (
  SELECT id, version, fetched_at AS valid_from, country, brewery_type,
         lag(brewery_type) OVER (PARTITION BY id ORDER BY version) AS before
  FROM versions
),
events AS (
  SELECT country, CAST(date_trunc('month', timezone('UTC', valid_from)) AS DATE) AS month, 1 AS opened, 0 AS closed
  FROM typed WHERE version = 1
  UNION ALL
  SELECT country, CAST(date_trunc('month', timezone('UTC', valid_from)) AS DATE) AS month, 0, 1
  FROM typed WHERE version > 1 AND brewery_type = 'closed' AND before IS DISTINCT FROM 'closed'
)
SELECT country, month, CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(closed) AS BIGINT) AS closed
FROM events GROUP BY country, month
