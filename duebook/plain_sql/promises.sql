-- uses: comments
SELECT DISTINCT customer_id, day AS promise_day, ptp_date::DATE AS due_day
FROM comments WHERE customer_id IS NOT NULL AND ptp_date::DATE >= day
