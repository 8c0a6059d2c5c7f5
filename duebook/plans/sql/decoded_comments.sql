-- uses: comments
SELECT customer_id::BIGINT AS customer_id, disposition AS collection_disposition,
       sub_disposition AS collection_sub_disposition, detail AS collection_sub_disposition2,
       callback_date, ptp_date, create_date AS comment_date
FROM comments WHERE strftime(day, '%Y-%m') = '2025-09'
