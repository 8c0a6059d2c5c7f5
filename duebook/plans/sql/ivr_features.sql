-- uses: allocation_roster, month_days, counted_calls, call_summary
SELECT customer_id,
       list(CASE WHEN MTD_AI > 0 AND day IN (SELECT day FROM counted_calls)
                 THEN coalesce(attempts, 0) END ORDER BY day) AS daily_ai,
       list(CASE WHEN MTD_CI > 0 AND day IN (SELECT day FROM counted_calls WHERE answered)
                 THEN coalesce(connects, 0) END ORDER BY day) AS daily_ci,
       MTD_AI, MTD_CI
FROM (SELECT customer_id, unnest((SELECT list(day) FROM month_days)) AS day FROM allocation_roster)
LEFT JOIN (
    SELECT customer_id, day, count(*) AS attempts, count(*) FILTER (answered) AS connects
    FROM counted_calls GROUP BY ALL
) USING (customer_id, day)
LEFT JOIN call_summary USING (customer_id)
GROUP BY customer_id, MTD_AI, MTD_CI
