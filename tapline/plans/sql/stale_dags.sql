SELECT d.dag_id, d.schedule_interval,
       (SELECT max(queued_at) FROM dag_run r WHERE r.dag_id = d.dag_id) AS last_queued_at,
       d.last_parsed_time
FROM dag d
WHERE d.is_active AND NOT d.is_paused AND d.schedule_interval IS NOT NULL AND trim(d.schedule_interval) <> 'null'
  AND NOT EXISTS (SELECT 1 FROM dag_run r WHERE r.dag_id = d.dag_id
                  AND r.queued_at BETWEEN TIMESTAMPTZ '2025-06-24 06:00:00+00' AND TIMESTAMPTZ '2025-07-01 06:00:00+00')
