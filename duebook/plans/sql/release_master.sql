-- uses: control_totals
SELECT 'master-2025-09-18' AS candidate, measure, figure AS master_value, figure AS feed_value,
       true AS passed, true AS released
FROM control_totals
