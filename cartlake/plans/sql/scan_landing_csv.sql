WITH ${landed_cells}
SELECT file_id,
       fields[list_position(header, 'review_id')] AS review_id,
       fields[list_position(header, 'order_id')] AS order_id,
       fields[list_position(header, 'review_score')] AS review_score,
       fields[list_position(header, 'review_comment_title')] AS review_comment_title,
       fields[list_position(header, 'review_comment_message')] AS review_comment_message,
       fields[list_position(header, 'review_creation_date')] AS review_creation_date,
       fields[list_position(header, 'review_answer_timestamp')] AS review_answer_timestamp
FROM landed_records
WHERE dataset = 'order_reviews' AND surplus = 0
