SELECT dag_id, count(*) AS runs, avg((epoch_us(start_date) - epoch_us(queued_at)) / 1e6) AS mean_wait_s,
       max((epoch_us(start_date) - epoch_us(queued_at)) / 1e6) AS max_wait_s,
       count(*) FILTER (WHERE (epoch_us(start_date) - epoch_us(queued_at)) / 1e6 > 60) AS waits_over_60s
FROM dag_run WHERE queued_at IS NOT NULL AND start_date IS NOT NULL GROUP BY dag_id
