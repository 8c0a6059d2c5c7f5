-- uses: payment_summary
SELECT * FROM payment_summary
