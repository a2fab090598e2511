WITH ${landed_cells},
texts AS (SELECT raw FROM landed_cells),
${readings}
SELECT dataset, column_name, count(text) AS n_values, count(whole) AS n_integer,
       count(amount) AS n_amount, count(moment) AS n_time,
       CASE WHEN n_values = 0 OR ends_with(column_name, 'zip_code_prefix') THEN 'string'
            WHEN n_integer >= 0.95 * n_values THEN 'bigint'
            WHEN n_amount >= 0.95 * n_values THEN 'decimal(18,2)'
            WHEN n_time >= 0.95 * n_values THEN 'timestamp_ntz'
            ELSE 'string' END AS proposed_type
FROM (SELECT DISTINCT dataset, unnest(header) AS column_name FROM landed_headers)
LEFT JOIN landed_cells USING (dataset, column_name)
LEFT JOIN readings USING (raw)
GROUP BY dataset, column_name
