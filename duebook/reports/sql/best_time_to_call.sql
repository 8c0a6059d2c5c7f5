-- uses: allocation_roster, calls
SELECT * FROM allocation_roster LEFT JOIN (
    SELECT customer_id, hour(start_date)::INTEGER AS best_hour, count(*) AS hour_attempts,
           count(*) FILTER (answered) AS hour_connects
    FROM calls WHERE start_date IS NOT NULL
    GROUP BY 1, 2 HAVING hour_connects > 0
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY hour_connects DESC, hour_attempts, best_hour) = 1
) USING (customer_id)
