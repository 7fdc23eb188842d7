SELECT execution_date,
       count(*) FILTER (WHERE state = 'failed') AS fail,
       count(*) FILTER (WHERE state = 'success') AS success
FROM dag_run WHERE state IN ('failed', 'success') GROUP BY execution_date
