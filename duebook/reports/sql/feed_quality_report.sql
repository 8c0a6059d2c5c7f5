-- uses: allocation_roster, logins, tickets, payments, comments, calls
SELECT feed, count(seen) AS row_count, count(seen) FILTER (customer_id IS NULL) AS missing_id,
       count(customer_id) FILTER (customer_id NOT IN (FROM allocation_roster)) AS off_roster,
       count(seen) FILTER (day IS NULL) AS missing_day, count(*) FILTER (day > '2025-09-18') AS after_as_of,
       count(seen) - different AS repeated_rows
FROM (
    SELECT 'logins' AS feed, count(*) AS different FROM (SELECT DISTINCT * FROM device_login_logs)
    UNION ALL SELECT 'tickets', count(*) FROM (SELECT DISTINCT * FROM ts_tickets)
    UNION ALL SELECT 'payments', count(*)
    FROM (SELECT DISTINCT * EXCLUDE (row_id, source_file, loaded_at) FROM payment_rows)
    UNION ALL SELECT 'comments', count(*) FROM (SELECT DISTINCT * FROM collection_comment_data)
    UNION ALL SELECT 'calls', count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file, loaded_at) FROM ivr_calls)
) LEFT JOIN (
    SELECT 'logins' AS feed, customer_id, day, true AS seen FROM logins
    UNION ALL SELECT 'tickets', customer_id, day, true FROM tickets
    UNION ALL SELECT 'payments', customer_id, day, true FROM payments
    UNION ALL SELECT 'comments', customer_id, day, true FROM comments
    UNION ALL SELECT 'calls', customer_id, day, true FROM calls
) USING (feed)
GROUP BY feed, different
