-- uses: comments
SELECT *, comment_count / sum(comment_count) OVER (PARTITION BY comment_month) AS share_of_month
FROM (
    SELECT date_trunc('month', day)::DATE AS comment_month, coalesce(outcome, '(none)') AS outcome, priority,
           count(*) AS comment_count, count(DISTINCT customer_id) AS customers
    FROM comments WHERE day IS NOT NULL GROUP BY 1, 2, 3
)
