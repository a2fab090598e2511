WITH texts AS (
    SELECT DISTINCT review_id, order_id, review_score <= 2 AS is_bad, review_comment_message AS raw
    FROM order_reviews WHERE review_score BETWEEN 1 AND 5 AND raw IS NOT NULL
),
${spellings},
occurrences AS (
    SELECT is_bad, unnest(list_distinct(w || [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))])) AS term
    FROM (SELECT is_bad, regexp_extract_all(normalized, '[a-z]+') AS w FROM texts JOIN spellings USING (raw))
)
SELECT term, count(*) AS n_reviews, count(*) FILTER (is_bad) AS n_bad,
       avg(is_bad::INT) / (SELECT nullif(avg(is_bad::INT), 0) FROM texts) AS lift
FROM occurrences
GROUP BY term
HAVING n_reviews >= 5
