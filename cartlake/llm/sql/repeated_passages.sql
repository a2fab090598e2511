WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS phrase
    FROM texts
), removed AS (
    SELECT DISTINCT doc_id, start + unnest(range(13)) AS place, true AS is_removed
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM texts LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
