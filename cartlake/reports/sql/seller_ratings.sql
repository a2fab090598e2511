WITH scores AS (
    SELECT order_id, avg(review_score) AS score
    FROM (SELECT DISTINCT * FROM order_reviews)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT seller_id, count(score) AS n_scored, count(*) FILTER (score <= 2) AS n_bad, avg(score) AS mean_score,
       (coalesce(sum(score), 0) + 10 * (SELECT avg(score) FROM scores)) / (count(score) + 10) AS rating
FROM sellers
LEFT JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) USING (seller_id)
LEFT JOIN scores USING (order_id)
GROUP BY seller_id
