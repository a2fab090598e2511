WITH parcels AS (
    SELECT DISTINCT order_id, carrier, order_delivered_carrier_date::DATE AS sent,
           order_delivered_customer_date::DATE AS arrived
    FROM shop_orders
    WHERE sent IS NOT NULL AND (order_delivered_customer_date < order_delivered_carrier_date) IS NOT TRUE
)
SELECT d.carrier, activity_date, count(*) FILTER (sent = activity_date) AS n_handed_over,
       count(*) FILTER (arrived = activity_date) AS n_delivered,
       count(*) FILTER (arrived IS NULL OR arrived > activity_date) AS n_in_transit
FROM (SELECT DISTINCT carrier, unnest([sent, arrived]) AS activity_date FROM parcels) d
JOIN parcels p ON p.carrier IS NOT DISTINCT FROM d.carrier AND sent <= activity_date
GROUP BY ALL
