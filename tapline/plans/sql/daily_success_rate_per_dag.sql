SELECT dag_id, CAST(timezone('UTC', execution_date) AS DATE) AS run_day,
       count(*) FILTER (WHERE state = 'success') AS success,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state IS NULL OR state NOT IN ('success', 'failed')) AS other,
       CASE WHEN count(*) FILTER (WHERE state IN ('success', 'failed')) > 0
            THEN count(*) FILTER (WHERE state = 'success') / count(*) FILTER (WHERE state IN ('success', 'failed')) END AS success_rate
FROM dag_run GROUP BY 1, 2
