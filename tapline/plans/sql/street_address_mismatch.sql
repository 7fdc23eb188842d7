SELECT id, street, address_1, landed_at,
       CASE WHEN address_1 IS NULL THEN 'street_only' WHEN street IS NULL THEN 'address_only' ELSE 'different' END AS kind
FROM brewery_landing
WHERE street IS DISTINCT FROM address_1
