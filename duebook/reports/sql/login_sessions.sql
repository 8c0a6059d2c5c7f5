-- uses: logins, payments
WITH marked AS (
    SELECT customer_id, create_date, count(*) AS copies,
           coalesce(create_date > lag(create_date) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM logins WHERE customer_id IS NOT NULL AND create_date IS NOT NULL GROUP BY customer_id, create_date
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY create_date)
), visits AS (
    SELECT customer_id, min(create_date) AS session_start, max(create_date) AS session_end,
           sum(copies)::BIGINT AS logins
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY create_date) AS visit FROM marked)
    GROUP BY customer_id, visit
)
SELECT *, EXISTS (FROM payments p WHERE p.customer_id = v.customer_id AND day = session_start::DATE) AS paid_same_day
FROM visits v
