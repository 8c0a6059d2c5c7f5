-- uses: comments
SELECT *, (SELECT min(create_date) FROM comments c
           WHERE c.customer_id = r.customer_id AND day > r.callback_date::DATE AND day <= '2025-09-18')
          AS next_comment_at
FROM (
    SELECT DISTINCT customer_id, create_date AS requested_at, callback_date FROM comments
    WHERE customer_id IS NOT NULL AND callback_date > create_date AND callback_date::DATE < '2025-09-18'
) r
WHERE NOT EXISTS (
    FROM comments c WHERE c.customer_id = r.customer_id AND day = r.callback_date::DATE AND create_date > requested_at
)
