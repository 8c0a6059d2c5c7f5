-- uses: calls
SELECT customer_id, day AS call_day,
       count(*) FILTER (loaded_at < DATE '2025-09-19') AS published_attempts,
       count(*) FILTER (loaded_at < DATE '2025-09-19' AND answered) AS published_connects,
       count(*) AS attempts, count(*) FILTER (answered) AS connects
FROM calls WHERE customer_id IS NOT NULL AND day < DATE '2025-09-18'
GROUP BY ALL HAVING attempts <> published_attempts
