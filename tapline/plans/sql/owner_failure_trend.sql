WITH owners AS (
  SELECT DISTINCT dag_id, regexp_replace(o, '^\s+|\s+$', '', 'g') AS owner
  FROM (SELECT dag_id, unnest(string_split(owners, ',')) AS o FROM dag WHERE owners IS NOT NULL)
),
per_dag_week AS (
  SELECT dag_id, CAST(date_trunc('week', timezone('UTC', execution_date)) AS DATE) AS week,
         count(*) AS finished, count(*) FILTER (WHERE state = 'failed') AS failed
  FROM dag_run WHERE state IN ('success', 'failed') GROUP BY 1, 2
)
SELECT owner, week, sum(finished) AS finished, sum(failed) AS failed, sum(failed) / sum(finished) AS failure_rate
FROM owners JOIN per_dag_week USING (dag_id)
WHERE owner <> ''
GROUP BY owner, week
