SELECT *, CAST(timezone('UTC', execution_date) AS DATE) AS run_date FROM dag_run
