-- uses: period, comments
SELECT customer_id,
       first(disposition ORDER BY create_date DESC, disposition DESC NULLS LAST)
           FILTER (day = (SELECT as_of - 1 FROM period)) AS yesterday_comment,
       first(outcome ORDER BY priority, create_date, outcome NULLS FIRST) AS mtd_most_positive_comment,
       CASE WHEN bool_or(contactable) THEN 'Contactable' ELSE 'NC' END AS contactable_vs_nc,
       count(*) AS mtd_comment_count,
       first(ptp_date ORDER BY create_date DESC, ptp_date DESC NULLS LAST) AS latest_ptp_date,
       first(callback_date ORDER BY create_date DESC, ptp_date DESC NULLS LAST, callback_date DESC NULLS LAST)
           AS latest_callback_date
FROM comments
WHERE customer_id IS NOT NULL AND date_trunc('month', day) = (SELECT first_day FROM period)
GROUP BY customer_id
