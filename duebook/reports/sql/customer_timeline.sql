-- uses: allocation_roster, logins, tickets, payments, comments, calls
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY event_at, feed, detail NULLS FIRST, amount NULLS FIRST)
           AS event_no,
       event_at, feed, detail, amount
FROM (
    SELECT customer_id, day::TIMESTAMP AS event_at, 'payment' AS feed, presentation_status AS detail, amount
    FROM payments
    UNION ALL SELECT customer_id, create_date, 'login', source, NULL FROM logins
    UNION ALL SELECT customer_id, create_date, 'ticket', source, NULL FROM tickets
    UNION ALL SELECT customer_id, create_date, 'comment', outcome, NULL FROM comments
    UNION ALL SELECT customer_id, coalesce(answer_date, start_date, end_date), 'call', disposition, NULL FROM calls
) JOIN allocation_roster USING (customer_id)
WHERE event_at IS NOT NULL
