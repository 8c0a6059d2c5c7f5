SELECT user_id, source, create_date::DATE AS create_date FROM ts_tickets WHERE create_date >= DATE '2024-01-02'
