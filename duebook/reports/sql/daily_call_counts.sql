-- uses: calls_dated_by_row
SELECT customer_id, day AS call_day, count(*) AS attempts, count(*) FILTER (answered) AS connects
FROM calls_dated_by_row GROUP BY ALL
