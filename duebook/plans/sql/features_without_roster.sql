-- uses: login_summary, ticket_summary, payment_summary, comment_summary, call_summary
SELECT * FROM login_summary
FULL JOIN ticket_summary USING (customer_id)
FULL JOIN payment_summary USING (customer_id)
FULL JOIN comment_summary USING (customer_id)
FULL JOIN call_summary USING (customer_id)
