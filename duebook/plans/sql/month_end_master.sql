-- uses: closed_period as period, master_totals
SELECT * FROM master_totals
