SELECT CAST(isodow(timezone('UTC', start_date)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', start_date)) AS INTEGER) AS hour,
       count(*) AS runs, count(*) FILTER (WHERE state = 'failed') AS failed
FROM dag_run WHERE start_date IS NOT NULL GROUP BY 1, 2
