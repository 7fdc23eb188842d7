-- Every id's last fetch before the end of each month, looked up month by month.
WITH fetched AS (SELECT * FROM brewery_landing WHERE id IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(fetched_at)), date_trunc('month', max(fetched_at)), INTERVAL 1 MONTH)) AS month
  FROM fetched
),
newest AS (
  SELECT m.month, f.id, f.country, f.brewery_type,
         rank() OVER (PARTITION BY m.month, f.id ORDER BY f.fetched_at DESC, f.landed_at DESC) AS place
  FROM months m JOIN fetched f ON f.fetched_at < m.month + INTERVAL 1 MONTH
),
states AS (SELECT month, id, max(country) AS country, max(brewery_type) AS brewery_type FROM newest WHERE place = 1 GROUP BY month, id)
SELECT month::DATE AS month, country, brewery_type, count(*) AS breweries FROM states GROUP BY ALL
