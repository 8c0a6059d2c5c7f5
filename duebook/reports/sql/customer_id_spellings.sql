-- uses: clean_ids, allocation_roster
SELECT source_table, raw AS raw_id, clean AS customer_id, count(*) AS row_count,
       coalesce(clean IN (FROM allocation_roster), false) AS on_roster
FROM (
    SELECT 'allocation_rows' AS source_table, customer_id AS raw FROM allocation_rows
    UNION ALL SELECT 'payment_rows', customer_id FROM payment_rows
    UNION ALL SELECT 'ivr_calls', customer_id FROM ivr_calls
) JOIN clean_ids USING (raw)
WHERE clean IS DISTINCT FROM raw
GROUP BY source_table, raw, clean
