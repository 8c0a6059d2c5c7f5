-- uses: calls
SELECT date_trunc('hour', start_date) AS hour_start, coalesce(campaign_name, '(none)') AS campaign_name,
       count(*) AS attempts, count(*) FILTER (answered) AS connects,
       coalesce(sum(credits_used), 0)::BIGINT AS credits_used
FROM calls WHERE start_date IS NOT NULL GROUP BY 1, 2
