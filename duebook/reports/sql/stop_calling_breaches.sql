-- uses: comments, calls
SELECT customer_id, stop_at, count(DISTINCT start_date) AS calls_after, min(start_date) AS first_call_at,
       max(start_date) AS last_call_at
FROM (SELECT customer_id, min(create_date) AS stop_at FROM comments WHERE outcome = 'Stop Calling' GROUP BY ALL)
JOIN calls USING (customer_id)
WHERE start_date > stop_at
GROUP BY ALL
