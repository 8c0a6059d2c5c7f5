-- uses: allocation_roster, payment_summary
SELECT * FROM allocation_roster LEFT JOIN payment_summary USING (customer_id)
