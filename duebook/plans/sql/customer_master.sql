-- uses: master_totals, ivr_features
SELECT master_totals.* EXCLUDE (MTD_AI, MTD_CI), ivr_features.* EXCLUDE (customer_id)
FROM master_totals JOIN ivr_features USING (customer_id)
