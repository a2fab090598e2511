WITH ${items},
claims AS (
    SELECT order_id, seller_id, (sum(coalesce(price, 0) + coalesce(freight_value, 0)) * 100)::HUGEINT AS claim
    FROM items WHERE seller_id IS NOT NULL GROUP BY ALL
), pots AS (
    SELECT order_id, (sum(payment_value) * 100)::HUGEINT AS pot
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY ALL
), divided AS (
    SELECT *, (pot * claim) // sum(claim) OVER same_order AS whole,
           (pot * claim) % sum(claim) OVER same_order AS remainder
    FROM claims JOIN pots USING (order_id)
    WHERE claim > 0 AND pot > 0
    WINDOW same_order AS (PARTITION BY order_id)
)
SELECT order_id, seller_id, claim::BIGINT AS claim_cents,
       (whole + (row_number() OVER (same_order ORDER BY remainder DESC, seller_id)
                 <= pot - sum(whole) OVER same_order)::INT)::BIGINT AS payout_cents
FROM divided
WINDOW same_order AS (PARTITION BY order_id)
