-- uses: payments, calls
SELECT feed, days_late, count(*) AS row_count, max(share_landed) AS share_landed
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY days_late) AS share_landed
    FROM (
        SELECT feed, greatest(loaded_at::DATE - day, 0)::INTEGER AS days_late
        FROM (SELECT 'payments' AS feed, loaded_at, day FROM payments
              UNION ALL SELECT 'calls', loaded_at, day FROM calls)
        WHERE day IS NOT NULL
    )
)
GROUP BY feed, days_late
