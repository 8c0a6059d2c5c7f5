-- uses: payments
SELECT customer_id, day FROM payments
WHERE day IS NOT NULL AND amount > 0 AND upper(presentation_status) IS DISTINCT FROM 'BOUNCED'
