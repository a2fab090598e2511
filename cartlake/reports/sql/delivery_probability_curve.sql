WITH parcels AS (
    SELECT DISTINCT order_id, carrier, coalesce(order_delivered_customer_date < '2023-01-01', false) AS arrived,
           if(arrived, order_delivered_customer_date::DATE, DATE '2022-12-31')
               - order_delivered_carrier_date::DATE AS duration
    FROM shop_orders
    WHERE order_delivered_carrier_date < '2023-01-01'
      AND (order_delivered_customer_date < order_delivered_carrier_date) IS NOT TRUE
), steps AS (
    SELECT s.carrier, transit_days, count(*) AS n_at_risk,
           count(*) FILTER (arrived AND duration = transit_days) AS n_delivered
    FROM (SELECT DISTINCT carrier, duration::INT AS transit_days FROM parcels WHERE arrived) s
    JOIN parcels p ON p.carrier IS NOT DISTINCT FROM s.carrier AND duration >= transit_days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - n_delivered / n_at_risk) OVER (PARTITION BY carrier ORDER BY transit_days) AS delivered_share
FROM steps
