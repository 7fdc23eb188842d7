SELECT dag_id,
       CAST(date_trunc('week', timezone('UTC', data_interval_end)) AS DATE) AS week,
       count(*) AS runs,
       avg((epoch_us(queued_at) - epoch_us(data_interval_end)) / 1e6) AS mean_queue_delay_s,
       max((epoch_us(queued_at) - epoch_us(data_interval_end)) / 1e6) AS max_queue_delay_s,
       avg((epoch_us(start_date) - epoch_us(data_interval_end)) / 1e6) AS mean_start_delay_s,
       max((epoch_us(start_date) - epoch_us(data_interval_end)) / 1e6) AS max_start_delay_s
FROM dag_run
WHERE run_type = 'scheduled' AND data_interval_end IS NOT NULL AND queued_at IS NOT NULL
GROUP BY 1, 2
