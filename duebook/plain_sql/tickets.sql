SELECT user_id::VARCHAR AS customer_id, source, create_date, create_date::DATE AS day FROM ts_tickets
