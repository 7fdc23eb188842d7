SELECT dag_id, task_id, count(*) AS instances,
       count(*) FILTER (WHERE try_number > 1) AS retried,
       CAST(max(try_number) AS INTEGER) AS max_try,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state = 'failed' AND try_number > 1) AS failed_after_retry
FROM task_instance GROUP BY dag_id, task_id
