SELECT execution_date, count(id) AS success FROM dag_run WHERE state = 'success' GROUP BY execution_date
