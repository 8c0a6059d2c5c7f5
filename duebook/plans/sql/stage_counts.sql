-- uses: allocation_roster, qualifying_logins, tickets, payments, comments, counted_calls
SELECT stage, rows_read, rows_used, (SELECT count(*) FROM allocation_roster) AS rows_written,
       (width + CASE WHEN stage IN ('ivr', 'master')
                     THEN (SELECT count(DISTINCT day) + count(DISTINCT day) FILTER (answered) FROM counted_calls)
                     ELSE 0 END)::INTEGER AS columns_written
FROM (
    SELECT 'allocation' AS stage, count(*) AS rows_read, (SELECT count(*) FROM allocations) AS rows_used, 1 AS width
    FROM allocation_rows
    UNION ALL SELECT 'app_login', count(*), (SELECT count(*) FROM qualifying_logins), 3 FROM logins
    UNION ALL SELECT 'tickets', count(*), count(customer_id) FILTER (day > DATE '2024-01-01'), 3 FROM tickets
    UNION ALL SELECT 'payments', count(*), count(customer_id), 4 FROM payments
    UNION ALL SELECT 'comments', count(*), count(customer_id) FILTER (strftime(day, '%Y-%m') = '2025-09'), 7
    FROM comments
    UNION ALL SELECT 'ivr', count(*), (SELECT count(*) FROM counted_calls), 3 FROM ivr_calls
    UNION ALL SELECT 'master', count(*), count(*), 16 FROM allocation_roster
)
