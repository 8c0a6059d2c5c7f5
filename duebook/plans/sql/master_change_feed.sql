-- uses: daily_snapshot_backfill
SELECT customer_id, feature,
       max(figure) FILTER (snapshot_day = '2025-09-17') AS old_value,
       max(figure) FILTER (snapshot_day = '2025-09-18') AS new_value
FROM (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM daily_snapshot_backfill)
    ON COLUMNS(* EXCLUDE (snapshot_day, customer_id)) INTO NAME feature VALUE figure
)
GROUP BY ALL HAVING old_value IS DISTINCT FROM new_value
