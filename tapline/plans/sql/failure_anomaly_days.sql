WITH bounds AS (
  SELECT min(CAST(timezone('UTC', execution_date) AS DATE)) AS lo, max(CAST(timezone('UTC', execution_date) AS DATE)) AS hi FROM dag_run
),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day, lo FROM bounds),
failed AS (
  SELECT CAST(timezone('UTC', execution_date) AS DATE) AS day, count(*) AS failed FROM dag_run WHERE state = 'failed' GROUP BY 1
),
daily AS (
  SELECT d.day, d.lo, coalesce(f.failed, 0) AS failed FROM days d LEFT JOIN failed f USING (day)
),
rolled AS (
  SELECT *, avg(failed) OVER w AS mean_14d, stddev_pop(failed) OVER w AS std_14d
  FROM daily WINDOW w AS (ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT day, failed, mean_14d, std_14d, failed > mean_14d + 3 * std_14d AS anomaly
FROM rolled WHERE day - lo >= 14
