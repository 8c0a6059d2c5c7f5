-- uses: payments
SELECT customer_id,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS reported_amount,
       coalesce(sum(amount) FILTER (fate = 'superseded'), 0)::DECIMAL(28, 2) AS superseded_amount,
       coalesce(sum(amount) FILTER (fate = 'bounced'), 0)::DECIMAL(28, 2) AS bounced_amount,
       coalesce(sum(amount) FILTER (fate = 'pending'), 0)::DECIMAL(28, 2) AS pending_amount,
       coalesce(sum(amount) FILTER (fate = 'net'), 0)::DECIMAL(28, 2) AS net_amount
FROM (
    SELECT *, CASE WHEN transaction_id <> '' AND row_number() OVER newest_first > 1 THEN 'superseded'
                   WHEN upper(presentation_status) = 'BOUNCED' THEN 'bounced'
                   WHEN upper(presentation_status) = 'PENDING' THEN 'pending'
                   ELSE 'net' END AS fate
    FROM payments
    WINDOW newest_first AS (PARTITION BY transaction_id ORDER BY loaded_at DESC, row_id DESC)
)
WHERE customer_id IS NOT NULL
  AND (created BETWEEN '2025-09-01' AND '2025-09-18' OR received BETWEEN '2025-09-01' AND '2025-09-18')
GROUP BY customer_id
