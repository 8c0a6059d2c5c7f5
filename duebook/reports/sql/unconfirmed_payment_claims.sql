-- uses: comments, valid_payments
SELECT *, (SELECT max(day) FROM valid_payments v WHERE v.customer_id = c.customer_id AND day < claim_day)
          AS previous_payment_day
FROM (
    SELECT customer_id, day AS claim_day, count(*) AS claims FROM comments
    WHERE customer_id IS NOT NULL AND day BETWEEN '2025-08-29' AND '2025-09-15'
      AND outcome IN ('Paid', 'Part Payment Collected', 'Paid on call waiver pending')
    GROUP BY ALL
) c
WHERE NOT EXISTS (FROM valid_payments v WHERE v.customer_id = c.customer_id AND abs(day - claim_day) <= 3)
