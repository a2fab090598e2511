WITH ${judged_orders}
SELECT carrier, purchase_month, count(*) AS n_orders, count(lead_days) AS n_valid,
       count(*) FILTER (is_late) AS n_late, n_late / nullif(n_valid, 0) AS late_rate,
       avg(lead_days) AS mean_lead_days, median(lead_days) AS median_lead_days
FROM judged_orders
GROUP BY carrier, purchase_month
