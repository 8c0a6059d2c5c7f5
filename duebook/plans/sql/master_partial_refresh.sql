-- uses: period_with_fresh_payments as period, master_totals
SELECT * FROM master_totals
