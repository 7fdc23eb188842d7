WITH finished AS (
  SELECT *, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS duration_s
  FROM dag_run
  WHERE state IN ('success', 'failed') AND start_date IS NOT NULL AND end_date IS NOT NULL
),
medians AS (SELECT dag_id, median(duration_s) AS median_s FROM finished GROUP BY dag_id HAVING count(*) >= 5)
SELECT f.id, f.dag_id, f.duration_s, m.median_s, f.duration_s / m.median_s AS ratio
FROM finished f JOIN medians m USING (dag_id)
WHERE f.duration_s > 3 * m.median_s
