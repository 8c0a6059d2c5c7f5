-- uses: allocation_roster, ticket_summary
SELECT * FROM allocation_roster LEFT JOIN ticket_summary USING (customer_id)
