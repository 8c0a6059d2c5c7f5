-- uses: login_features, ticket_summary, payment_summary, comment_summary, call_summary
SELECT * FROM login_features
LEFT JOIN ticket_summary USING (customer_id)
LEFT JOIN payment_summary USING (customer_id)
LEFT JOIN comment_summary USING (customer_id)
LEFT JOIN call_summary USING (customer_id)
