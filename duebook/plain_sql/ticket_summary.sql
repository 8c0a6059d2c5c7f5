-- uses: period, tickets
SELECT customer_id, source AS latest_ticket_source,
       CASE WHEN months <= 1 THEN '<=1 month' WHEN months <= 3 THEN '1-3 months' WHEN months <= 6 THEN '3-6 months'
            WHEN months <= 12 THEN '6-12 months' ELSE '>12 months' END AS latest_ticket_recency_bucket
FROM (SELECT *, abs(date_diff('month', day, (SELECT as_of FROM period))) AS months FROM tickets)
WHERE customer_id IS NOT NULL AND day > DATE '2024-01-01' AND create_date < (SELECT known_before FROM period)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY day DESC, source DESC NULLS LAST) = 1
