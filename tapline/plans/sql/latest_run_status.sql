SELECT dag_id, execution_date, state
FROM dag_run r
WHERE execution_date = (SELECT max(execution_date) FROM dag_run r2 WHERE r2.dag_id = r.dag_id)
ORDER BY execution_date DESC
