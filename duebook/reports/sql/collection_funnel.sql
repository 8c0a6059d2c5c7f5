-- uses: allocations, payments, comments, calls
WITH worked AS (FROM comments WHERE day BETWEEN '2025-09-01' AND '2025-09-18'),
     dialled AS (FROM calls WHERE day BETWEEN '2025-09-01' AND '2025-09-18')
SELECT source_file, count(*) AS allocated, count(*) FILTER (tried) AS attempted, count(*) FILTER (spoke) AS reached,
       count(*) FILTER (spoke AND gave_date) AS promised,
       count(*) FILTER (spoke AND gave_date AND has_paid) AS promised_and_paid, count(*) FILTER (has_paid) AS paid
FROM (
    SELECT DISTINCT source_file, customer_id,
           customer_id IN (SELECT customer_id FROM worked UNION SELECT customer_id FROM dialled) AS tried,
           customer_id IN (SELECT customer_id FROM worked WHERE contactable
                           UNION SELECT customer_id FROM dialled WHERE answered) AS spoke,
           customer_id IN (SELECT customer_id FROM worked WHERE ptp_date IS NOT NULL) AS gave_date,
           customer_id IN (SELECT customer_id FROM payments WHERE day BETWEEN '2025-09-01' AND '2025-09-18') AS has_paid
    FROM allocations
)
GROUP BY source_file
