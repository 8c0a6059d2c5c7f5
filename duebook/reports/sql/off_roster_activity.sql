-- uses: allocation_roster, payments, comments, calls
SELECT customer_id, count(*) FILTER (feed = 'call') AS call_count, coalesce(sum(credits), 0)::BIGINT AS credits_used,
       count(*) FILTER (feed = 'comment') AS comment_count, count(*) FILTER (feed = 'payment') AS payment_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (
    SELECT customer_id, day, 'payment' AS feed, NULL AS credits, amount FROM payments
    UNION ALL SELECT customer_id, day, 'comment', NULL, NULL FROM comments
    UNION ALL SELECT customer_id, day, 'call', credits_used, NULL FROM calls
) ANTI JOIN allocation_roster USING (customer_id)
WHERE customer_id IS NOT NULL AND strftime(day, '%Y-%m') = '2025-09'
GROUP BY customer_id
