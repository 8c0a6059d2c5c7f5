-- uses: payments
SELECT transaction_id, row_id, customer_id, amount AS amt_payment, created AS create_date,
       received AS received_date, presentation_status, loaded_at
FROM payments WHERE transaction_id <> ''
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC, row_id DESC) = 1
