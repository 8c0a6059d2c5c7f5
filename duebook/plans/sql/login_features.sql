-- uses: allocation_roster, login_summary
SELECT customer_id, coalesce(app_login, 'No') AS app_login, latest_login_date
FROM allocation_roster LEFT JOIN login_summary USING (customer_id)
