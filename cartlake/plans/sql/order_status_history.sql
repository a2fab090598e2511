WITH ${order_versions},
versions AS (FROM order_versions),
${status_periods}
SELECT order_id, period_no, status, valid_from, valid_to, is_current FROM status_periods
