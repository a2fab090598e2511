WITH ${items},
bills AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due FROM items GROUP BY ALL),
payments AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS received
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY ALL
)
SELECT order_id, coalesce(due, 0)::DOUBLE AS billed, coalesce(received, 0)::DOUBLE AS paid,
       (coalesce(received, 0) - coalesce(due, 0))::DOUBLE AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN received IS NULL THEN 'no_payment'
            WHEN received - due > 0.01 THEN 'overpaid' WHEN received - due < -0.01 THEN 'underpaid' END AS finding
FROM bills FULL JOIN payments USING (order_id)
WHERE finding IS NOT NULL
