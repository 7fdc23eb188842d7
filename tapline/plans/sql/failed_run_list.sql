SELECT id, dag_id, run_id, execution_date, start_date, end_date FROM dag_run WHERE state = 'failed'
