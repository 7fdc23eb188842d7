SELECT id, landed_at, count(*) AS copies FROM brewery_landing GROUP BY country, id, name, brewery_type, state_province, state, city, street, address_1, address_2, address_3, postal_code, phone, website_url, latitude, longitude, fetched_at, landed_at HAVING count(*) > 1
