-- uses: payments
SELECT row_id, 'no_id' AS problem, raw_id AS raw_value, source_file FROM payments WHERE customer_id IS NULL
UNION ALL SELECT row_id, 'bad_amount', amt_payment, source_file FROM payments WHERE amount IS NULL
UNION ALL SELECT row_id, 'bad_create_date', create_date, source_file FROM payments
WHERE create_date IS NOT NULL AND created IS NULL
UNION ALL SELECT row_id, 'bad_received_date', received_date, source_file FROM payments
WHERE received_date IS NOT NULL AND received IS NULL
UNION ALL SELECT row_id, 'no_date', NULL, source_file FROM payments WHERE day IS NULL
