SELECT raw, CASE WHEN year(day) > 0 THEN day END AS day
FROM (
    SELECT raw,
           CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN try_strptime(bare, '%Y-%m-%d')::DATE
                WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}') THEN try_strptime(bare, '%m/%d/%Y')::DATE END AS day
    FROM (
        SELECT raw, regexp_replace(regexp_replace(raw, '^ +| +$', '', 'g'),
                                   '[ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?$', '') AS bare
        FROM (SELECT create_date AS raw FROM payment_rows UNION SELECT received_date FROM payment_rows)
    )
)
