-- uses: clean_ids
SELECT source_file, clean AS customer_id
FROM allocation_rows JOIN clean_ids ON raw = allocation_rows.customer_id
WHERE clean IS NOT NULL
