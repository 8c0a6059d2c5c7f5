-- uses: allocation_roster, comment_summary
SELECT * FROM allocation_roster LEFT JOIN comment_summary USING (customer_id)
