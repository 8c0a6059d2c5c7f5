-- uses: counted_calls
SELECT customer_id, count(*) AS MTD_AI, count(*) FILTER (answered) AS MTD_CI FROM counted_calls GROUP BY ALL
