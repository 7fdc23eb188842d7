SELECT dag_id, max(execution_date) AS last_execution_date, count(*) AS runs
FROM dag_run WHERE dag_id IS NOT NULL GROUP BY dag_id HAVING max(execution_date) IS NOT NULL
