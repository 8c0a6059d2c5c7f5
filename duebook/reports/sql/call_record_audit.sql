-- uses: calls
SELECT coalesce(slave_id, '(none)') AS slave_id, count(*) AS calls,
       count(answer_date) FILTER (NOT answered) AS stamped_but_unanswered,
       count(*) FILTER (answered AND answer_date IS NULL) AS answered_but_unstamped,
       count(*) FILTER (end_date < start_date) AS ended_before_start,
       count(*) FILTER (end_date - start_date > INTERVAL 1 HOUR) AS left_hanging,
       coalesce(sum(credits_used) FILTER (NOT answered), 0)::BIGINT AS credits_without_answer
FROM calls GROUP BY 1
