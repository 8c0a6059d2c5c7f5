-- uses: allocation_roster, month_days, qualifying_logins, payments, comments, counted_calls
WITH grid AS (
    SELECT unnest((SELECT list(day) FROM month_days WHERE day <= DATE '2025-09-18')) AS snapshot_day, customer_id
    FROM allocation_roster
), logged_in AS (
    SELECT DISTINCT snapshot_day, customer_id, 'Yes' AS app_login
    FROM grid JOIN qualifying_logins USING (customer_id) WHERE day <= snapshot_day
), paid AS (
    SELECT snapshot_day, customer_id, sum(amount)::DECIMAL(28, 2) AS sum_paid_this_month,
           count(*) AS payment_count_this_month
    FROM grid JOIN payments USING (customer_id)
    WHERE created BETWEEN DATE '2025-09-01' AND snapshot_day OR received BETWEEN DATE '2025-09-01' AND snapshot_day
    GROUP BY ALL
), worked AS (
    SELECT snapshot_day, customer_id, count(*) AS mtd_comment_count,
           CASE WHEN bool_or(contactable) THEN 'Contactable' ELSE 'NC' END AS contactable_vs_nc
    FROM grid JOIN comments USING (customer_id) WHERE day BETWEEN DATE '2025-09-01' AND snapshot_day
    GROUP BY snapshot_day, customer_id
), dialled AS (
    SELECT snapshot_day, customer_id, count(*) AS MTD_AI, count(*) FILTER (answered) AS MTD_CI
    FROM grid JOIN counted_calls USING (customer_id) WHERE day <= snapshot_day
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(app_login, 'No') AS app_login) FROM grid
LEFT JOIN logged_in USING (snapshot_day, customer_id)
LEFT JOIN paid USING (snapshot_day, customer_id)
LEFT JOIN worked USING (snapshot_day, customer_id)
LEFT JOIN dialled USING (snapshot_day, customer_id)
