-- The normalized form of each value in texts(raw). A capital sigma that ends a word has its own
-- lower case, which DuckDB's lower() does not apply.
spellings AS (
    SELECT raw, nullif(trim(regexp_replace(folded, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS normalized
    FROM (
        SELECT raw,
               lower(regexp_replace(raw, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS lowered,
               translate(regexp_replace(lowered, '[\x{0300}-\x{036F}]', '', 'g'),
                         'àáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'aaaaaaceeeeiiiinooooouuuuyy') AS folded
        FROM (SELECT DISTINCT raw FROM texts)
    )
)
