WITH ${landed_cells}
SELECT dataset, column_name, coalesce(n_well_formed, 0) AS n_rows, count(raw) AS n_filled,
       count(DISTINCT raw) AS n_distinct, coalesce(sum(length(raw)), 0)::BIGINT AS n_chars
FROM (SELECT DISTINCT dataset, unnest(header) AS column_name FROM landed_headers)
LEFT JOIN (SELECT dataset, count(*) AS n_well_formed FROM landed_records WHERE surplus = 0 GROUP BY ALL)
    USING (dataset)
LEFT JOIN landed_cells USING (dataset, column_name)
GROUP BY ALL
