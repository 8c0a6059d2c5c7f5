-- uses: calls
WITH dialled AS (SELECT DISTINCT customer_id, phone FROM calls WHERE customer_id IS NOT NULL)
SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
FROM dialled a JOIN dialled b ON a.phone = b.phone AND a.customer_id <> b.customer_id
