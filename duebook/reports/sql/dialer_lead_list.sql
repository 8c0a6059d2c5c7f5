-- uses: allocation_roster, calls, comments, valid_payments, promise_outcomes
SELECT customer_id, phone,
       CASE WHEN customer_id IN (SELECT customer_id FROM comments WHERE outcome = 'Stop Calling' AND day <= '2025-09-18')
                THEN 'stop'
            WHEN customer_id IN (SELECT customer_id FROM valid_payments WHERE day BETWEEN '2025-09-01' AND '2025-09-18')
                THEN 'paid'
            WHEN customer_id IN (SELECT customer_id FROM promise_outcomes WHERE status = 'open') THEN 'promised'
            WHEN phone IS NULL THEN 'no_phone'
            WHEN tries >= 7 THEN 'rest'
            ELSE 'dial' END AS action
FROM allocation_roster LEFT JOIN (
    SELECT customer_id, first(phone ORDER BY answered DESC, start_date DESC, phone) FILTER (phone IS NOT NULL) AS phone,
           count(DISTINCT start_date) FILTER (start_date >= '2025-09-13') AS tries
    FROM calls WHERE start_date < '2025-09-19' GROUP BY customer_id
) USING (customer_id)
