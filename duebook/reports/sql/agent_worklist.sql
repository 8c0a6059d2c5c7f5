-- uses: allocations, master_totals, comments
SELECT source_file,
       (row_number() OVER (PARTITION BY source_file ORDER BY priority, connects DESC, customer_id))::INTEGER
           AS list_position,
       customer_id, priority, connects
FROM (
    SELECT DISTINCT source_file, customer_id, coalesce(priority, 20) AS priority, coalesce(MTD_CI, 0) AS connects
    FROM allocations JOIN master_totals USING (customer_id)
    ANTI JOIN (FROM comments WHERE outcome = 'Stop Calling' AND day <= '2025-09-18') USING (customer_id)
    LEFT JOIN outcome_ladder ON label = mtd_most_positive_comment
    WHERE payment_count_this_month IS NULL
)
QUALIFY list_position <= 100
