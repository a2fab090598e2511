-- The landed files' records and, for the well-formed ones, their values by column name.
landed_lines AS (
    SELECT file_id, dataset, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, regexp_extract_all(ltrim(content, chr(65279)), '(?:[^"\r\n]|"[^"]*")+') AS lines
        FROM landing_files
    )
), landed_fields AS MATERIALIZED (
    SELECT * EXCLUDE (line),
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
    FROM landed_lines
), landed_headers AS (
    SELECT file_id, dataset, fields AS header FROM landed_fields WHERE line_no = 1
), landed_records AS (
    SELECT f.*, header, len(fields) - len(header) AS surplus
    FROM landed_fields f JOIN landed_headers USING (file_id)
    WHERE line_no > 1
), landed_cells AS (
    SELECT file_id, dataset, landed_at, line_no, unnest(header) AS column_name, unnest(fields) AS raw
    FROM landed_records
    WHERE surplus = 0
)
