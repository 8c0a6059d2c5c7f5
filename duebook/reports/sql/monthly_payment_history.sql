-- uses: payments
SELECT *, (sum(amount) OVER history)::DECIMAL(28, 2) AS running_amount,
       date_diff('month', lag(payment_month) OVER history, payment_month)::INTEGER AS months_since_previous
FROM (
    SELECT customer_id, date_trunc('month', day)::DATE AS payment_month, count(*) AS payment_count,
           sum(amount)::DECIMAL(28, 2) AS amount
    FROM payments WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
WINDOW history AS (PARTITION BY customer_id ORDER BY payment_month)
