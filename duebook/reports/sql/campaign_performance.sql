-- uses: calls
SELECT *, connects / attempts AS connect_rate, credits_used / nullif(connects, 0) AS credits_per_connect
FROM (
    SELECT date_trunc('month', day)::DATE AS call_month, coalesce(campaign_name, '(none)') AS campaign_name,
           count(*) AS attempts, count(*) FILTER (answered) AS connects,
           count(*) FILTER (digits_pressed <> '') AS key_presses,
           count(DISTINCT customer_id) AS customers_called,
           count(DISTINCT customer_id) FILTER (answered) AS customers_reached,
           coalesce(sum(credits_used), 0)::BIGINT AS credits_used,
           coalesce(sum(bill_seconds), 0)::BIGINT AS bill_seconds
    FROM calls WHERE day IS NOT NULL GROUP BY 1, 2
)
