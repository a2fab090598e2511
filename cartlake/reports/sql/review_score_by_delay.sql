WITH ${judged_orders}
SELECT greatest(-15, least(15, delay_days))::INT AS delay_days, count(*) AS n_reviews,
       count(DISTINCT order_id) AS n_orders, avg(review_score) AS mean_score,
       count(*) FILTER (review_score <= 2) / count(*) AS bad_share,
       count(*) FILTER (trim(review_comment_message, ' ') <> '') / count(*) AS comment_share
FROM (SELECT DISTINCT * FROM order_reviews) JOIN judged_orders USING (order_id)
WHERE is_valid AND review_score BETWEEN 1 AND 5
GROUP BY 1
