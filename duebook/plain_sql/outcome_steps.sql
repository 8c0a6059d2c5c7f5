-- uses: comments
SELECT *, lag(outcome) OVER history AS previous, lag(create_date) OVER history AS previous_at
FROM (
    SELECT customer_id, create_date, max(outcome) AS outcome FROM comments
    WHERE customer_id IS NOT NULL AND create_date IS NOT NULL AND outcome IS NOT NULL
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY customer_id ORDER BY create_date)
