SELECT customer_id, create_date, source, app_type
FROM device_login_logs SEMI JOIN collection_view USING (customer_id)
WHERE create_date::DATE > DATE '2025-09-01'
