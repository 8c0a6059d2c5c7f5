-- uses: outcome_steps
SELECT previous AS from_outcome, outcome AS to_outcome, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY previous) AS probability,
       avg(date_diff('microsecond', previous_at, create_date)) / 3.6e9 AS mean_hours
FROM outcome_steps WHERE previous IS NOT NULL GROUP BY previous, outcome
