-- uses: calls
SELECT customer_id, day AS call_day, count(*) AS attempts, count(*) FILTER (answered) AS connects
FROM (SELECT DISTINCT * EXCLUDE (source_file, loaded_at) FROM calls)
WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
