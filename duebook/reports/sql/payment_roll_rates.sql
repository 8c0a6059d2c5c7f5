-- uses: allocation_roster, valid_payments
WITH ages AS (
    SELECT customer_id,
           [date_diff('month', max(day) FILTER (day <= '2025-08-31'), DATE '2025-08-31'),
            date_diff('month', max(day) FILTER (day <= '2025-09-18'), DATE '2025-09-18')] AS months
    FROM allocation_roster LEFT JOIN valid_payments USING (customer_id) GROUP BY customer_id
), named AS (
    SELECT [CASE WHEN age IS NULL THEN 'never' WHEN age <= 1 THEN '<=1 month' WHEN age <= 3 THEN '1-3 months'
                 WHEN age <= 6 THEN '3-6 months' WHEN age <= 12 THEN '6-12 months' ELSE '>12 months' END
            FOR age IN months] AS buckets
    FROM ages
)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_bucket) AS roll_rate
FROM (SELECT buckets[1] AS from_bucket, buckets[2] AS to_bucket, count(*) AS customers FROM named GROUP BY ALL)
