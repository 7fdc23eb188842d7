-- A period starts at the span's start or where a successful run ends, unless another one covers that
-- moment, and lasts until the next successful run starts or the span ends.
WITH runs AS (
  SELECT dag_id, data_interval_start AS s, data_interval_end AS e, coalesce(state, '') AS state FROM dag_run
  WHERE dag_id IN (SELECT dag_id FROM dag) AND data_interval_start < data_interval_end
),
done AS (SELECT * FROM runs WHERE state = 'success'),
spans AS (SELECT dag_id, min(s) AS first, max(e) AS last FROM runs GROUP BY dag_id),
starts AS (SELECT dag_id, first AS t FROM spans UNION SELECT dag_id, e FROM done),
bare AS (SELECT * FROM starts t WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.dag_id = t.dag_id AND d.s <= t.t AND d.e > t.t)),
periods AS (
  SELECT b.dag_id, b.t AS period_start, coalesce(min(d.s), any_value(p.last)) AS period_end
  FROM bare b JOIN spans p ON p.dag_id = b.dag_id AND b.t < p.last
  LEFT JOIN done d ON d.dag_id = b.dag_id AND d.s > b.t GROUP BY b.dag_id, b.t
)
SELECT p.dag_id, period_start, period_end, count(r.s) AS runs, count(r.s) FILTER (r.state IN ('running', 'queued')) AS open_runs
FROM periods p LEFT JOIN runs r ON r.dag_id = p.dag_id AND r.s < p.period_end AND r.e > p.period_start
GROUP BY p.dag_id, period_start, period_end
