SELECT c.customer_id::VARCHAR AS customer_id, create_date, create_date::DATE AS day, ptp_date, callback_date,
       coalesce(head.label, state.label) AS disposition, body.label AS sub_disposition, sub.label AS detail,
       coalesce(body.label, head.label, state.label) AS outcome,
       coalesce(ranked.priority, 20) AS priority, coalesce(spoken.contactable, false) AS contactable
FROM collection_comment_data c
LEFT JOIN st_comment note ON note.id = c.comment_id
LEFT JOIN collection_labels state ON state.kind = 'status' AND state.id = note.status_id
LEFT JOIN collection_labels head ON head.kind = 'header' AND head.id = c.dis_head
LEFT JOIN collection_labels body ON body.kind = 'disposition' AND body.id = c.dis_body
LEFT JOIN collection_labels sub ON sub.kind = 'sub_disposition' AND sub.id = c.dis_sub
LEFT JOIN outcome_ladder ranked ON ranked.label = coalesce(body.label, head.label, state.label)
LEFT JOIN outcome_ladder spoken ON spoken.label = body.label
