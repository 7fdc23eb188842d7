SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, status, count(*) AS attempts,
       count(DISTINCT url) AS pages, avg(elapsed_ms) AS mean_elapsed_ms
FROM api_responses GROUP BY 1, 2
