SELECT url, min(page) AS page, count(*) AS attempts,
       arg_max_null(status, request_id) AS final_status,
       coalesce(bool_or(status = 200), false) AND count(*) <= 3 AS succeeded,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM api_responses GROUP BY url
