SELECT comment_id, status_id, (SELECT label FROM collection_labels WHERE kind = 'status' AND id = status_id) AS status,
       count(*) AS comment_count
FROM collection_comment_data JOIN st_comment note ON note.id = comment_id
WHERE create_date::DATE BETWEEN '2025-09-01' AND '2025-09-30'
GROUP BY comment_id, status_id
