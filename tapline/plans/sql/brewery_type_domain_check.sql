SELECT brewery_type, count(*) AS rows,
       CASE WHEN lower(regexp_replace(brewery_type, '^\s+|\s+$', '', 'g')) IN ('micro', 'nano', 'regional', 'brewpub', 'large', 'planning', 'bar', 'contract', 'proprietor', 'closed')
            THEN lower(regexp_replace(brewery_type, '^\s+|\s+$', '', 'g')) END AS folded_match
FROM brewery_landing
WHERE brewery_type IS NOT NULL AND brewery_type NOT IN ('micro', 'nano', 'regional', 'brewpub', 'large', 'planning', 'bar', 'contract', 'proprietor', 'closed')
GROUP BY brewery_type
