SELECT id, dag_id, run_id, run_type, execution_date, state, start_date, end_date,
       (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS duration_s
FROM dag_run
WHERE execution_date BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
