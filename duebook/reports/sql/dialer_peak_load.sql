WITH spans AS (
    SELECT slave_id, start_date, end_date FROM ivr_calls WHERE slave_id IS NOT NULL AND end_date > start_date
), loads AS (
    SELECT s.slave_id, moment, starts, count(*) AS in_progress
    FROM (SELECT slave_id, start_date AS moment, count(*) AS starts FROM spans GROUP BY ALL) s
    JOIN (SELECT *, unnest(generate_series(date_trunc('hour', start_date), end_date, INTERVAL 1 HOUR)) AS in_hour
          FROM spans) c
      ON c.slave_id = s.slave_id AND in_hour = date_trunc('hour', moment) AND start_date <= moment AND moment < end_date
    GROUP BY ALL
)
SELECT slave_id, moment::DATE AS start_day, sum(starts)::BIGINT AS calls_started, max(in_progress) AS peak_calls,
       first(moment ORDER BY in_progress DESC, moment) AS peak_at
FROM loads GROUP BY ALL
