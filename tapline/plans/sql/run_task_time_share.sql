WITH per_run AS (
  SELECT dag_id, run_id, count(*) AS tasks, sum(duration) AS task_s FROM task_instance GROUP BY dag_id, run_id
),
runs AS (
  SELECT r.id, r.dag_id, (epoch_us(r.end_date) - epoch_us(r.start_date)) / 1e6 AS wall_s,
         coalesce(p.tasks, 0) AS tasks, coalesce(p.task_s, 0.0) AS task_s
  FROM dag_run r LEFT JOIN per_run p ON p.dag_id = r.dag_id AND p.run_id = r.run_id
  WHERE r.state IN ('success', 'failed') AND r.start_date IS NOT NULL AND r.end_date IS NOT NULL
)
SELECT *, CASE WHEN wall_s <> 0 THEN task_s / wall_s END AS busy_ratio FROM runs
