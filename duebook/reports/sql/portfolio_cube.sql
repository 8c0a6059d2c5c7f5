-- uses: master_totals
SELECT coalesce(app, 'all') AS app_login, coalesce(recency, 'all') AS latest_ticket_recency_bucket,
       coalesce(contact, 'all') AS contactable_vs_nc, count(*) AS customers, count(payment_count_this_month) AS payers,
       coalesce(sum(sum_paid_this_month), 0)::DECIMAL(28, 2) AS amount, coalesce(sum(MTD_AI), 0)::BIGINT AS attempts,
       coalesce(sum(MTD_CI), 0)::BIGINT AS connects, payers / customers AS payer_rate
FROM (
    SELECT *, app_login AS app, coalesce(latest_ticket_recency_bucket, 'none') AS recency,
           coalesce(contactable_vs_nc, 'none') AS contact
    FROM master_totals
)
GROUP BY CUBE (app, recency, contact) HAVING count(*) > 0
