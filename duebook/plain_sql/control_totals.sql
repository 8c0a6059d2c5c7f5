-- uses: master_totals
SELECT unnest(['rows', 'ids', 'logins', 'tickets', 'sum_paid_this_month', 'payment_count_this_month',
               'mtd_comment_count', 'MTD_AI', 'MTD_CI']) AS measure,
       unnest([count(*), count(DISTINCT customer_id), count(*) FILTER (app_login = 'Yes'),
               count(latest_ticket_recency_bucket), coalesce(sum(sum_paid_this_month), 0),
               coalesce(sum(payment_count_this_month), 0)::BIGINT, coalesce(sum(mtd_comment_count), 0)::BIGINT,
               coalesce(sum(MTD_AI), 0)::BIGINT, coalesce(sum(MTD_CI), 0)::BIGINT]) AS figure
FROM master_totals
