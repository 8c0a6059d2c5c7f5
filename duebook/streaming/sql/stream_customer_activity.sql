-- uses: allocation_roster, logins, tickets, payments, comments, calls
SELECT * FROM allocation_roster
LEFT JOIN (SELECT customer_id, max(create_date) AS last_login_at FROM logins GROUP BY 1) USING (customer_id)
LEFT JOIN (SELECT customer_id, max(create_date) AS last_ticket_at FROM tickets GROUP BY 1) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, max(greatest(created, received)) AS latest_payment_date FROM payments GROUP BY 1
) USING (customer_id)
LEFT JOIN (SELECT customer_id, max(create_date) AS last_comment_at FROM comments GROUP BY 1) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, max(start_date) AS last_call_at, max(start_date) FILTER (answered) AS last_answered_at
    FROM calls GROUP BY 1
) USING (customer_id)
