SELECT hostname, date_trunc('hour', start_date) AS hour, count(*) AS tasks,
       coalesce(sum(duration), 0.0) AS busy_s, count(*) FILTER (WHERE state = 'failed') AS failed
FROM task_instance WHERE hostname IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2
