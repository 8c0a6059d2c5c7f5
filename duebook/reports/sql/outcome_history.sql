-- uses: outcome_steps
SELECT customer_id, create_date AS valid_from, outcome,
       lead(create_date) OVER (PARTITION BY customer_id ORDER BY create_date) AS valid_to,
       valid_to IS NULL AS is_current
FROM outcome_steps WHERE outcome IS DISTINCT FROM previous
