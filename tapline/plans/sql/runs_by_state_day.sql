SELECT CAST(timezone('UTC', execution_date) AS DATE) AS run_day, state, count(*) AS runs, count(DISTINCT dag_id) AS pipelines FROM dag_run GROUP BY 1, 2
