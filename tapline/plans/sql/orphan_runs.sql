SELECT dag_id, count(*) AS runs, min(execution_date) AS first_execution_date,
       max(execution_date) AS last_execution_date, arg_max_null(state, row(execution_date, id)) AS last_state
FROM dag_run
WHERE dag_id IS NOT NULL AND dag_id NOT IN (SELECT dag_id FROM dag WHERE dag_id IS NOT NULL)
GROUP BY dag_id
