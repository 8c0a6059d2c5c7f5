-- uses: calls
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, phone ORDER BY start_date) AS try_no
    FROM (
        SELECT customer_id, phone, start_date, bool_or(answered) AS answered FROM calls
        WHERE customer_id IS NOT NULL AND phone IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL
    )
)
SELECT customer_id, phone, count(*) AS tries, max(streak) AS longest_streak,
       arg_max(streak, try_no) AS current_streak, max(start_date) FILTER (answered) AS last_answered_at
FROM (
    SELECT *, try_no - max(if(answered, try_no, 0)) OVER (PARTITION BY customer_id, phone ORDER BY try_no) AS streak
    FROM numbered
)
GROUP BY ALL
