-- uses: period, logins
SELECT * FROM logins
WHERE customer_id IN (SELECT customer_id::VARCHAR FROM collection_view)
  AND day > (SELECT first_day FROM period) AND create_date < (SELECT known_before FROM period)
