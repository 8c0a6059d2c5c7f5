-- uses: period, payments
SELECT customer_id, max(greatest(created, received)) AS latest_payment_date,
       (sum(amount) FILTER (is_current))::DECIMAL(28, 2) AS sum_paid_this_month,
       nullif(count(*) FILTER (is_current), 0) AS payment_count_this_month
FROM (
    SELECT *, created BETWEEN (SELECT first_day FROM period) AND (SELECT payments_as_of FROM period)
              OR received BETWEEN (SELECT first_day FROM period) AND (SELECT payments_as_of FROM period) AS is_current
    FROM payments
)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
