-- uses: payments
SELECT DISTINCT transaction_id, coalesce(upper(presentation_status), 'UNKNOWN') AS status, customer_id, amount
FROM payments WHERE transaction_id <> ''
