SELECT * FROM dag_run
