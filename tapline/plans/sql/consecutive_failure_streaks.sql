WITH runs AS (
  SELECT dag_id, id, execution_date, state,
         lag(state) OVER (PARTITION BY dag_id ORDER BY execution_date, id) AS prev_state
  FROM dag_run WHERE state IN ('success', 'failed')
),
numbered AS (
  SELECT *, sum(CASE WHEN state = 'failed' AND prev_state IS DISTINCT FROM 'failed' THEN 1 ELSE 0 END)
              OVER (PARTITION BY dag_id ORDER BY execution_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
  FROM runs
),
streaks AS (
  SELECT dag_id, streak, min(execution_date) AS streak_start, max(execution_date) AS streak_end,
         CAST(count(*) AS INTEGER) AS failures, max(row(execution_date, id)) AS last_run
  FROM numbered WHERE state = 'failed' GROUP BY dag_id, streak
)
SELECT s.dag_id, s.streak_start, s.streak_end, s.failures,
       EXISTS (SELECT 1 FROM runs r WHERE r.dag_id = s.dag_id AND r.state = 'success'
               AND row(r.execution_date, r.id) > s.last_run) AS recovered
FROM streaks s WHERE s.failures >= 3
