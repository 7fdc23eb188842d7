WITH per_dag AS (
  SELECT dag_id, max(execution_date) AS last_execution_date,
         arg_max_null(state, row(execution_date, id)) AS last_state,
         count(*) FILTER (WHERE execution_date >= TIMESTAMPTZ '2025-06-24 00:00:00+00' AND execution_date < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS runs_7d,
         count(*) FILTER (WHERE state = 'failed' AND execution_date >= TIMESTAMPTZ '2025-06-24 00:00:00+00' AND execution_date < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS failed_7d
  FROM dag_run GROUP BY dag_id
)
SELECT d.dag_id, d.is_paused, d.is_active, p.last_execution_date, p.last_state,
       coalesce(p.runs_7d, 0) AS runs_7d, coalesce(p.failed_7d, 0) AS failed_7d
FROM dag d LEFT JOIN per_dag p USING (dag_id)
