WITH typed AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat, CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon
  FROM brewery_landing
),
flags AS (
  SELECT id, country, lat AS latitude, lon AS longitude,
         lat IS NOT NULL AND (isnan(lat) OR isinf(lat) OR lat < -90 OR lat > 90) AS bad_lat,
         lon IS NOT NULL AND (isnan(lon) OR isinf(lon) OR lon < -180 OR lon > 180) AS bad_lon
  FROM typed
)
SELECT id, country, latitude, longitude,
       CASE WHEN bad_lat AND bad_lon THEN 'both' WHEN bad_lat THEN 'latitude' ELSE 'longitude' END AS bad_field
FROM flags WHERE bad_lat OR bad_lon
