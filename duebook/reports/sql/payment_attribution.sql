-- uses: payments, comments, calls, logins
SELECT row_id, p.customer_id, day AS payment_day, amount, coalesce(channel, 'none') AS channel, touch_at
FROM payments p
LEFT JOIN (
    SELECT customer_id, 'comment' AS channel, 1 AS preference, create_date AS touch_at FROM comments
    UNION ALL SELECT customer_id, 'call', 2, answer_date FROM calls WHERE answered
    UNION ALL SELECT customer_id, 'login', 3, create_date FROM logins
) t ON t.customer_id = p.customer_id AND touch_at::DATE BETWEEN day - 7 AND day
WHERE p.customer_id IS NOT NULL AND strftime(day, '%Y-%m') = '2025-09'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY touch_at DESC, preference) = 1
