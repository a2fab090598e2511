-- What each value in texts(raw) reads as under the text formats; null where it is a misfit.
readings AS (
    SELECT raw,
           nullif(trim(raw, ' '), '') AS text,
           CASE WHEN regexp_full_match(text, '-?[0-9]{1,9}') THEN text::BIGINT END AS whole,
           CASE WHEN regexp_full_match(text, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN text::DECIMAL(18, 2) END AS amount,
           CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
                 AND text >= '0001' THEN try_cast(text AS TIMESTAMP) END AS moment
    FROM (SELECT DISTINCT raw FROM texts)
)
