SELECT id, dag_id, run_id, start_date,
       (epoch_us(TIMESTAMPTZ '2025-07-01 06:00:00+00') - epoch_us(start_date)) / 1e6 / 3600.0 AS hours_running
FROM dag_run
WHERE state = 'running' AND (start_date IS NULL OR start_date < TIMESTAMPTZ '2025-06-30 06:00:00+00')
