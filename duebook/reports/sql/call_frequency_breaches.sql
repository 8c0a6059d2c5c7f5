-- uses: calls
WITH by_day AS (
    SELECT customer_id, start_date::DATE AS call_day, count(DISTINCT start_date) AS tries
    FROM calls WHERE customer_id IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL
)
SELECT d.customer_id, d.call_day, d.tries AS calls_that_day, sum(w.tries)::BIGINT AS calls_in_7_days
FROM by_day d JOIN by_day w ON w.customer_id = d.customer_id AND w.call_day BETWEEN d.call_day - 6 AND d.call_day
GROUP BY ALL HAVING calls_in_7_days > 7
