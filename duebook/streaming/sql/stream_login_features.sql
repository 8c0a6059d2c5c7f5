-- uses: login_summary
SELECT * FROM login_summary
