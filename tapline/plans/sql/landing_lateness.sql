SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day,
       count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 > 86400) AS late_rows,
       CAST(max((epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6) AS DOUBLE) AS max_delay_s,
       count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > CAST(timezone('UTC', fetched_at) AS DATE)) AS landed_after_day
FROM brewery_landing GROUP BY 1
