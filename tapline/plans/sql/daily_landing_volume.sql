WITH kinds AS (
  SELECT CAST(timezone('UTC', r.landed_at) AS DATE) AS land_day,
         CASE WHEN r.id IS NULL THEN 'null_id'
              WHEN NOT EXISTS (SELECT 1 FROM brewery_landing e WHERE e.id = r.id AND e.landed_at < r.landed_at) THEN 'new'
              WHEN EXISTS (SELECT 1 FROM brewery_landing e WHERE e.id = r.id AND e.landed_at < r.landed_at
                           AND row(e.country, e.id, e.name, e.brewery_type, e.state_province, e.state, e.city, e.street, e.address_1, e.address_2, e.address_3, e.postal_code, e.phone, e.website_url, e.latitude, e.longitude) IS NOT DISTINCT FROM row(r.country, r.id, r.name, r.brewery_type, r.state_province, r.state, r.city, r.street, r.address_1, r.address_2, r.address_3, r.postal_code, r.phone, r.website_url, r.latitude, r.longitude)) THEN 'unchanged'
              ELSE 'changed' END AS kind
  FROM brewery_landing r
)
SELECT land_day, count(*) AS rows,
       count(*) FILTER (WHERE kind = 'null_id') AS null_ids,
       count(*) FILTER (WHERE kind = 'new') AS new_ids,
       count(*) FILTER (WHERE kind = 'changed') AS changed,
       count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM kinds GROUP BY land_day
