-- uses: period, clean_ids, parsed_dates
SELECT p.* REPLACE (ids.clean AS customer_id), p.customer_id AS raw_id,
       CASE WHEN regexp_full_match(amt_payment, ' *[+-]?\d{1,15}(\.\d+)? *')
            THEN try_cast(trim(amt_payment) AS DECIMAL(18, 2)) END AS amount,
       created.day AS created, received.day AS received, coalesce(created.day, received.day) AS day
FROM payment_rows p
LEFT JOIN clean_ids ids ON ids.raw = p.customer_id
LEFT JOIN parsed_dates created ON created.raw = p.create_date
LEFT JOIN parsed_dates received ON received.raw = p.received_date
WHERE loaded_at < (SELECT known_before FROM period)
