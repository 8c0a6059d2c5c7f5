-- uses: allocation_roster, month_days, logins, tickets, payments, comments, calls
SELECT customer_id, day AS activity_day, count(*) FILTER (feed = 'login') AS logins,
       count(*) FILTER (feed = 'ticket') AS tickets, count(*) FILTER (feed = 'payment') AS payments,
       count(*) FILTER (feed = 'comment') AS comments, count(*) FILTER (feed = 'call') AS attempts,
       count(*) FILTER (feed = 'connect') AS connects
FROM (SELECT customer_id, unnest((SELECT list(day) FROM month_days)) AS day FROM allocation_roster)
LEFT JOIN (
    SELECT customer_id, day, 'login' AS feed FROM logins
    UNION ALL SELECT customer_id, day, 'ticket' FROM tickets
    UNION ALL SELECT customer_id, day, 'payment' FROM payments
    UNION ALL SELECT customer_id, day, 'comment' FROM comments
    UNION ALL SELECT customer_id, day, 'call' FROM calls
    UNION ALL SELECT customer_id, day, 'connect' FROM calls WHERE answered
) USING (customer_id, day)
GROUP BY ALL
