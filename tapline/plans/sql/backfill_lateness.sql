SELECT id, dag_id, run_type, execution_date, queued_at,
       (epoch_us(queued_at) - epoch_us(coalesce(data_interval_end, execution_date))) / 1e6 / 3600.0 AS lag_hours
FROM dag_run
WHERE queued_at IS NOT NULL AND (epoch_us(queued_at) - epoch_us(coalesce(data_interval_end, execution_date))) / 1e6 / 3600.0 > 24
