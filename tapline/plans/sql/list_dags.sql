SELECT dag_id, is_active, owners, last_parsed_time FROM dag ORDER BY dag_id LIMIT 50
