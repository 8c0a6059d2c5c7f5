-- uses: calls
WITH by_day AS (
    SELECT operator, day, count(*) AS attempts, count(*) FILTER (answered) AS connects
    FROM calls WHERE operator IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT d.operator, d.day AS call_day, d.attempts, d.connects / d.attempts AS connect_rate,
       sum(b.connects) / sum(b.attempts) AS baseline_rate,
       coalesce(2 * d.connects * sum(b.attempts) < sum(b.connects) * d.attempts, false) AS is_drop
FROM by_day d LEFT JOIN by_day b ON b.operator = d.operator AND b.day BETWEEN d.day - 14 AND d.day - 1
GROUP BY d.operator, d.day, d.attempts, d.connects
