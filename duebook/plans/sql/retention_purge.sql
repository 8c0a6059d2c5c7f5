-- uses: allocation_roster, logins, tickets, payments, comments, calls
WITH activity AS (
    SELECT 'logins' AS feed, customer_id, day FROM logins
    UNION ALL SELECT 'tickets', customer_id, day FROM tickets
    UNION ALL SELECT 'payments', customer_id, day FROM payments
    UNION ALL SELECT 'comments', customer_id, day FROM comments
    UNION ALL SELECT 'calls', customer_id, day FROM calls
), expired AS (
    SELECT customer_id AS gone FROM activity
    EXCEPT FROM allocation_roster
    EXCEPT SELECT customer_id::VARCHAR FROM collection_view
    EXCEPT SELECT customer_id FROM activity WHERE day >= '2025-08-19'
)
SELECT name AS feed, count(gone) AS rows_erased, count(feed) - count(gone) AS rows_kept,
       count(DISTINCT gone) AS customers_erased
FROM (SELECT unnest(['logins', 'tickets', 'payments', 'comments', 'calls']) AS name)
LEFT JOIN activity ON feed = name
LEFT JOIN expired ON gone = customer_id
GROUP BY name
