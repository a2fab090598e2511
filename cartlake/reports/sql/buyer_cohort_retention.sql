WITH ${judged_orders},
placed AS (
    SELECT customer_unique_id AS buyer, purchase_month, min(purchase_month) OVER (PARTITION BY buyer) AS cohort_month
    FROM judged_orders JOIN shop_customers USING (customer_id)
    WHERE buyer IS NOT NULL AND purchase_month IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, purchase_month)::INT AS months_since,
       count(DISTINCT buyer) AS n_buyers, count(*) AS n_orders, cohort_size, n_buyers / cohort_size AS retention
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
