-- uses: period, calls
SELECT customer_id, answer_date::DATE AS day, answered FROM calls
WHERE customer_id IS NOT NULL AND date_trunc('month', answer_date) = (SELECT first_day FROM period)
