-- uses: payments, calls, clean_ids
WITH texts AS (
    SELECT raw, clean, regexp_replace(raw, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text_id FROM clean_ids
), activity AS (
    SELECT * FROM (SELECT raw_id, 1 AS paid, amount FROM payments UNION ALL SELECT raw_id, 0, NULL FROM calls)
    JOIN texts ON raw = raw_id
)
SELECT a.text_id, a.clean AS clean_id, count(*) OVER (PARTITION BY a.clean) AS merged_ids,
       count(*) FILTER (paid = 1 AND f.text_id = a.text_id) AS text_payments,
       count(*) FILTER (paid = 0 AND f.text_id = a.text_id) AS text_calls,
       coalesce(sum(amount) FILTER (f.text_id = a.text_id), 0) AS text_amount,
       count(*) FILTER (paid = 1) AS clean_payments, count(*) FILTER (paid = 0) AS clean_calls,
       coalesce(sum(amount), 0) AS clean_amount
FROM (SELECT DISTINCT text_id, clean FROM allocation_rows JOIN texts ON raw = customer_id WHERE text_id <> '') a
LEFT JOIN activity f ON f.clean = a.clean
GROUP BY a.text_id, a.clean
