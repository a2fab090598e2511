-- The periods of unchanged status among the rows of versions.
winners AS (
    SELECT order_id, updated_at, CASE WHEN change_type = 'delete' THEN 'deleted' ELSE order_status END AS status
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY update_id DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM winners
    WINDOW history AS (PARTITION BY order_id ORDER BY updated_at)
    QUALIFY row_number() OVER history = 1 OR status IS DISTINCT FROM lag(status) OVER history
), status_periods AS (
    SELECT order_id, (row_number() OVER history)::INT AS period_no, status, updated_at AS valid_from,
           lead(updated_at) OVER history AS valid_to, valid_to IS NULL AS is_current
    FROM starts
    WINDOW history AS (PARTITION BY order_id ORDER BY updated_at)
)
