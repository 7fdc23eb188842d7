SELECT operator, count(*) AS instances,
       count(*) FILTER (WHERE state IN ('success', 'failed')) AS ran,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       CASE WHEN count(*) FILTER (WHERE state IN ('success', 'failed')) > 0
            THEN count(*) FILTER (WHERE state = 'failed') / count(*) FILTER (WHERE state IN ('success', 'failed')) END AS failure_rate
FROM task_instance GROUP BY operator
