SELECT * REPLACE (customer_id::VARCHAR AS customer_id), create_date::DATE AS day FROM device_login_logs
