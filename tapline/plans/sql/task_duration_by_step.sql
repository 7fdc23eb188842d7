WITH steps AS (
  SELECT dag_id, task_id, count(*) AS instances, sum(duration) AS total_s, avg(duration) AS mean_s, max(duration) AS max_s
  FROM task_instance WHERE state = 'success' AND duration IS NOT NULL GROUP BY dag_id, task_id
)
SELECT *, total_s / sum(total_s) OVER (PARTITION BY dag_id) AS share_of_dag FROM steps
