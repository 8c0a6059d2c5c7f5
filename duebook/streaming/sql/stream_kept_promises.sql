-- uses: promises, valid_payments
SELECT DISTINCT customer_id, promise_day, due_day
FROM promises JOIN valid_payments USING (customer_id) WHERE day BETWEEN promise_day AND due_day
