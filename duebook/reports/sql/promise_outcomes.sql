-- uses: promises, valid_payments
SELECT p.customer_id, promise_day, due_day, min(day) AS first_payment_day,
       CASE WHEN min(day) <= due_day THEN 'kept' WHEN due_day >= '2025-09-18' THEN 'open' ELSE 'broken' END AS status
FROM promises p
LEFT JOIN valid_payments v ON v.customer_id = p.customer_id AND day BETWEEN promise_day AND DATE '2025-09-18'
WHERE promise_day <= '2025-09-18'
GROUP BY p.customer_id, promise_day, due_day
