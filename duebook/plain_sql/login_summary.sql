-- uses: qualifying_logins
SELECT customer_id, 'Yes' AS app_login, max(create_date) AS latest_login_date FROM qualifying_logins GROUP BY ALL
