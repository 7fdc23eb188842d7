WITH owners AS (
  SELECT DISTINCT dag_id, regexp_replace(o, '^\s+|\s+$', '', 'g') AS owner
  FROM (SELECT dag_id, unnest(string_split(owners, ',')) AS o FROM dag WHERE owners IS NOT NULL)
),
per_dag AS (
  SELECT dag_id, count(*) AS runs, count(*) FILTER (WHERE state = 'failed') AS failed,
         count(*) FILTER (WHERE state = 'success') AS success
  FROM dag_run GROUP BY dag_id
)
SELECT owner, count(DISTINCT o.dag_id) AS dags, sum(runs) AS runs, sum(failed) AS failed, sum(success) AS success
FROM owners o JOIN per_dag p USING (dag_id)
WHERE owner <> ''
GROUP BY owner
