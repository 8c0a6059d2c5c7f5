-- uses: allocation_roster, month_days, payments
WITH lines AS (
    SELECT customer_id, day, amount, day = min(day) OVER (PARTITION BY customer_id) AS is_first
    FROM payments JOIN allocation_roster USING (customer_id) JOIN month_days USING (day)
), by_day AS (
    SELECT day AS payment_day, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
           count(DISTINCT customer_id) FILTER (is_first) AS new_payers
    FROM month_days LEFT JOIN lines USING (day) GROUP BY day
)
SELECT *, (sum(amount) OVER so_far)::DECIMAL(28, 2) AS cumulative_amount,
       (sum(new_payers) OVER so_far)::BIGINT AS cumulative_payers,
       sum(new_payers) OVER so_far / (SELECT nullif(count(*), 0) FROM allocation_roster) AS payer_share
FROM by_day WINDOW so_far AS (ORDER BY payment_day)
