-- uses: month_days, calls
SELECT day AS call_day, count(customer_id) AS attempts, count(answer_date) AS reported_attempts,
       count(customer_id) FILTER (answer_date IS NULL) AS lost_attempts,
       count(DISTINCT customer_id) - count(DISTINCT customer_id) FILTER (answer_date IS NOT NULL) AS lost_customers
FROM month_days LEFT JOIN (FROM calls WHERE customer_id IS NOT NULL) USING (day)
GROUP BY day
