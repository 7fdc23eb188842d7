-- The number of runs is constant between two moments at which some run starts or ends.
WITH held AS (
  SELECT r.dag_id, d.max_active_runs, r.start_date AS s,
         coalesce(r.end_date, CASE WHEN r.state = 'running' THEN TIMESTAMPTZ '2025-07-01 06:00:00+00' END) AS e
  FROM dag_run r JOIN dag d ON r.dag_id = d.dag_id WHERE d.max_active_runs >= 1
),
runs AS (SELECT * FROM held WHERE s < e),
moments AS (SELECT dag_id, s AS t FROM runs UNION SELECT dag_id, e FROM runs),
stretches AS (SELECT dag_id, t, lead(t) OVER (PARTITION BY dag_id ORDER BY t) AS until FROM moments),
counted AS (
  SELECT m.dag_id, r.max_active_runs, m.t, m.until, count(*) AS n
  FROM stretches m JOIN runs r ON r.dag_id = m.dag_id AND r.s <= m.t AND r.e > m.t GROUP BY ALL
)
SELECT dag_id, max_active_runs, max(n) AS peak_runs,
       coalesce(sum(epoch_us(until) - epoch_us(t)) FILTER (n >= max_active_runs), 0) / 1e6 AS full_s,
       coalesce(sum(epoch_us(until) - epoch_us(t)) FILTER (n > max_active_runs), 0) / 1e6 AS over_s
FROM counted GROUP BY dag_id, max_active_runs
