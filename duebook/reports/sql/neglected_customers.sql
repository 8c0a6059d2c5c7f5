-- uses: allocation_roster, comments, calls
SELECT customer_id, max(day) AS last_attempt_day, (DATE '2025-09-18' - max(day))::INTEGER AS days_since
FROM allocation_roster LEFT JOIN (
    FROM (SELECT customer_id, day FROM comments UNION SELECT customer_id, day FROM calls) WHERE day <= '2025-09-18'
) USING (customer_id)
GROUP BY customer_id HAVING count(*) FILTER (day >= '2025-09-05') = 0
