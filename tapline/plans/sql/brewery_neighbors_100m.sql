WITH current_rows AS (
  SELECT country, id, name, brewery_type, state_province, state, city, address_1, address_2, address_3, postal_code, phone, website_url,
         CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
         fetched_at, landed_at
  FROM brewery_landing
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC) = 1
),
points AS (
  SELECT id, city, latitude, longitude FROM current_rows
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude)
),
pairs AS (
  SELECT a.id AS id_a, b.id AS id_b, a.city AS city_a, b.city AS city_b,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM points a JOIN points b ON a.id < b.id AND abs(a.latitude - b.latitude) < 0.01
)
SELECT id_a, id_b, distance_km, coalesce(city_a = city_b, false) AS same_city FROM pairs WHERE distance_km <= 0.1
