-- uses: calls
SELECT try_no, previous_result, count(*) AS tries, count(*) FILTER (result = 'ANSWERED') AS connects,
       connects / tries AS connect_rate
FROM (
    SELECT result, least(row_number() OVER that_day, 10)::INTEGER AS try_no,
           coalesce(lag(result) OVER that_day, 'FIRST') AS previous_result
    FROM (
        SELECT customer_id, start_date,
               CASE WHEN bool_or(answered) THEN 'ANSWERED' ELSE coalesce(max(upper(disposition)), 'UNKNOWN') END
                   AS result
        FROM calls WHERE customer_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2
    )
    WINDOW that_day AS (PARTITION BY customer_id, start_date::DATE ORDER BY start_date)
)
GROUP BY try_no, previous_result
