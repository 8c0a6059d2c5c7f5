-- uses: tickets, calls
SELECT customer_id, ticket_at, count(*) AS prior_calls, count(*) FILTER (answered) AS prior_connects,
       max(start_date) AS last_call_at
FROM (SELECT DISTINCT customer_id, create_date AS ticket_at FROM tickets) JOIN calls USING (customer_id)
WHERE start_date >= ticket_at - INTERVAL 48 HOUR AND start_date < ticket_at
GROUP BY ALL
