SELECT execution_date, count(id) AS fail FROM dag_run WHERE state = 'failed' GROUP BY execution_date ORDER BY execution_date DESC LIMIT 50
