WITH vals AS (
  SELECT 'latitude' AS field, latitude AS raw_value FROM brewery_landing
  UNION ALL
  SELECT 'longitude', longitude FROM brewery_landing
)
SELECT field, raw_value, CASE WHEN regexp_matches(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(raw_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS parsed,
       raw_value IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$') THEN TRY_CAST(regexp_replace(raw_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL AS failed,
       count(*) AS rows
FROM vals GROUP BY field, raw_value
