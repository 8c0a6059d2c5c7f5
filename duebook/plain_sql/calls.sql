-- uses: period, clean_ids
SELECT c.* REPLACE (clean AS customer_id), c.customer_id AS raw_id,
       coalesce(answer_date, start_date, end_date)::DATE AS day,
       coalesce(upper(disposition) = 'ANSWERED', false) AS answered,
       nullif(regexp_replace(mobile_number, '[^0-9]', '', 'g'), '') AS phone
FROM ivr_calls c LEFT JOIN clean_ids ON raw = c.customer_id
WHERE loaded_at < (SELECT known_before FROM period)
