-- Ids that the newest listing lacks, by the first listing after their last one.
WITH listings AS (SELECT DISTINCT listed_at FROM directory_listing),
last_seen AS (SELECT id, max(listed_at) AS listed_at FROM directory_listing WHERE id IS NOT NULL GROUP BY id),
gone AS (
  SELECT l.id, (SELECT min(d.country) FROM directory_listing d WHERE d.id = l.id AND d.listed_at = l.listed_at) AS country,
         (SELECT min(n.listed_at) FROM listings n WHERE n.listed_at > l.listed_at) AS gone_at
  FROM last_seen l
)
SELECT country, date_trunc('month', gone_at)::DATE AS month, count(*) AS gone
FROM gone WHERE gone_at IS NOT NULL GROUP BY ALL
