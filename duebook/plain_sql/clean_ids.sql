SELECT raw,
       CASE WHEN regexp_full_match(bare, '[0-9]+(\.0+)?')
            THEN coalesce(nullif(ltrim(split_part(bare, '.', 1), '0'), ''), '0')
            ELSE nullif(bare, '') END AS clean
FROM (
    SELECT raw, regexp_replace(raw, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS bare
    FROM (
        SELECT customer_id AS raw FROM allocation_rows
        UNION SELECT customer_id FROM payment_rows
        UNION SELECT customer_id FROM ivr_calls
    )
)
