-- uses: payments
SELECT payment_month, payment_mode, count(*) AS payment_count, count(*) FILTER (bounced) AS bounced_count,
       bounced_count / payment_count AS bounce_rate,
       coalesce(sum(amount) FILTER (bounced), 0)::DECIMAL(28, 2) AS bounced_amount,
       first(bounce_reason ORDER BY uses DESC, bounce_reason) FILTER (bounced AND bounce_reason IS NOT NULL)
           AS top_reason
FROM (
    SELECT *, count(*) OVER (PARTITION BY payment_month, payment_mode, bounced, bounce_reason) AS uses
    FROM (
        SELECT date_trunc('month', day)::DATE AS payment_month, coalesce(lower(mode), 'unknown') AS payment_mode,
               upper(presentation_status) = 'BOUNCED' AS bounced, bounce_reason, amount
        FROM payments WHERE day IS NOT NULL
    )
)
GROUP BY payment_month, payment_mode
