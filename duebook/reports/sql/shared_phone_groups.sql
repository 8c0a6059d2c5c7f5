-- uses: calls, phone_neighbours
WITH RECURSIVE linked(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM calls WHERE customer_id IS NOT NULL
    UNION SELECT other, origin FROM linked JOIN phone_neighbours ON one = customer_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM linked GROUP BY customer_id)
