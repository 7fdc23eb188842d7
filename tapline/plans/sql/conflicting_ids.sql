SELECT id,
       count(DISTINCT row(country, id, name, brewery_type, state_province, state, city, street, address_1, address_2, address_3, postal_code, phone, website_url, latitude, longitude)) AS versions,
       count(*) AS landings,
       list_filter([CASE WHEN count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'country' END, CASE WHEN count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'id' END, CASE WHEN count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'name' END, CASE WHEN count(DISTINCT brewery_type) + max(CASE WHEN brewery_type IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'brewery_type' END, CASE WHEN count(DISTINCT state_province) + max(CASE WHEN state_province IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'state_province' END, CASE WHEN count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'state' END, CASE WHEN count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'city' END, CASE WHEN count(DISTINCT street) + max(CASE WHEN street IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'street' END, CASE WHEN count(DISTINCT address_1) + max(CASE WHEN address_1 IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'address_1' END, CASE WHEN count(DISTINCT address_2) + max(CASE WHEN address_2 IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'address_2' END, CASE WHEN count(DISTINCT address_3) + max(CASE WHEN address_3 IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'address_3' END, CASE WHEN count(DISTINCT postal_code) + max(CASE WHEN postal_code IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'postal_code' END, CASE WHEN count(DISTINCT phone) + max(CASE WHEN phone IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'phone' END, CASE WHEN count(DISTINCT website_url) + max(CASE WHEN website_url IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'website_url' END, CASE WHEN count(DISTINCT latitude) + max(CASE WHEN latitude IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'latitude' END, CASE WHEN count(DISTINCT longitude) + max(CASE WHEN longitude IS NULL THEN 1 ELSE 0 END) >= 2 THEN 'longitude' END], lambda x: x IS NOT NULL) AS changed_fields
FROM brewery_landing
WHERE id IS NOT NULL
GROUP BY id
HAVING count(DISTINCT row(country, id, name, brewery_type, state_province, state, city, street, address_1, address_2, address_3, postal_code, phone, website_url, latitude, longitude)) >= 2
