SELECT link_name, count(seen) FILTER (id IS NULL) AS null_refs, count(found) AS matched_refs,
       count(id) FILTER (found IS NULL) AS dangling_refs, count(DISTINCT id) FILTER (found IS NULL) AS dangling_ids
FROM (SELECT unnest(['customer_id', 'comment_id', 'dis_head', 'dis_body', 'dis_sub', 'status_id']) AS link_name)
LEFT JOIN (
    SELECT unnest(['customer_id', 'comment_id', 'dis_head', 'dis_body', 'dis_sub', 'status_id']) AS link_name,
           unnest([customer_id, comment_id, dis_head, dis_body, dis_sub, status_id]) AS id, true AS seen
    FROM collection_comment_data LEFT JOIN st_comment ON st_comment.id = comment_id
) USING (link_name)
LEFT JOIN (
    SELECT 'customer_id' AS link_name, id, true AS found FROM st_customer_detail
    UNION ALL SELECT 'comment_id', id, true FROM st_comment
    UNION ALL SELECT CASE kind WHEN 'header' THEN 'dis_head' WHEN 'disposition' THEN 'dis_body'
                               WHEN 'sub_disposition' THEN 'dis_sub' WHEN 'status' THEN 'status_id' END, id, true
    FROM collection_labels
) USING (link_name, id)
GROUP BY link_name
