SELECT order_id, review_id, review_score, review_comment_message, review_answer_timestamp,
       count(*) OVER (PARTITION BY order_id) AS n_reviews
FROM (SELECT DISTINCT * FROM order_reviews)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC) = 1
