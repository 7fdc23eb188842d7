SELECT r.id, r.dag_id, r.run_id,
       (SELECT t.task_id FROM task_instance t
         WHERE t.dag_id = r.dag_id AND t.run_id = r.run_id AND t.state = 'failed'
         ORDER BY t.start_date NULLS LAST, t.task_id LIMIT 1) AS first_failed_task,
       (SELECT count(*) FROM task_instance t WHERE t.dag_id = r.dag_id AND t.run_id = r.run_id AND t.state = 'failed') AS failed_tasks,
       (SELECT count(*) FROM task_instance t WHERE t.dag_id = r.dag_id AND t.run_id = r.run_id AND t.state = 'upstream_failed') AS blocked_tasks
FROM dag_run r WHERE r.state = 'failed'
