-- uses: calls
SELECT customer_id, day, answered FROM calls
WHERE customer_id IS NOT NULL AND day BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
