WITH texts AS (SELECT unnest([city, note]) AS raw FROM staged_lines),
${spellings}
SELECT record_id, c.normalized AS city, n.normalized AS note
FROM staged_lines l
LEFT JOIN spellings c ON c.raw = l.city
LEFT JOIN spellings n ON n.raw = l.note
