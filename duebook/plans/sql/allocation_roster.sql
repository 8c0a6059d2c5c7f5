-- uses: allocations
SELECT DISTINCT customer_id FROM allocations
