WITH texts AS (SELECT geolocation_city AS raw FROM geo_points UNION SELECT customer_city FROM shop_customers),
${spellings},
usual_cities AS (
    SELECT geolocation_zip_code_prefix AS prefix, normalized AS usual
    FROM geo_points JOIN spellings ON raw = geolocation_city
    WHERE normalized IS NOT NULL
    GROUP BY prefix, usual
    QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY count(*) DESC, usual) = 1
), compared AS (
    SELECT customer_id, normalized AS own, usual
    FROM shop_customers
    LEFT JOIN spellings ON raw = customer_city
    LEFT JOIN usual_cities ON prefix = customer_zip_code_prefix
), judged AS (
    -- DuckDB counts edits in bytes, so each letter is first replaced by a one-byte code.
    SELECT *, CASE WHEN usual IS NULL THEN 'no_reference'
                   WHEN own IS NULL THEN 'filled'
                   WHEN own = usual THEN 'confirmed'
                   WHEN levenshtein(
                       array_to_string([chr(instr(own || usual, c)::INT) FOR c IN split(own, '')], ''),
                       array_to_string([chr(instr(own || usual, c)::INT) FOR c IN split(usual, '')], '')
                   ) <= 2 THEN 'corrected'
                   ELSE 'conflict' END AS action
    FROM compared
)
SELECT customer_id, CASE WHEN action IN ('filled', 'corrected') THEN usual ELSE own END AS city, action
FROM judged
