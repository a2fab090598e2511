WITH payments AS (
    SELECT order_id, payment_type, order_approved_at, (payment_value::DECIMAL(38, 2) * 100)::BIGINT AS cents,
           CASE WHEN payment_installments BETWEEN 1 AND 24 THEN payment_installments ELSE 1 END AS n
    FROM (SELECT DISTINCT * FROM order_payments) JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE payment_value > 0 AND order_approved_at IS NOT NULL
)
SELECT (date_trunc('month', order_approved_at) + to_months(k::INT))::DATE AS due_month, payment_type,
       count(*) AS n_installments, count(DISTINCT order_id) AS n_orders,
       sum(cents // n + if(k = 0, cents % n, 0)) / 100 AS amount
FROM (SELECT *, unnest(range(n)) AS k FROM payments)
GROUP BY ALL
