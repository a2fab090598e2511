WITH weighed AS (
    SELECT *, CASE WHEN product_weight_g > 0 THEN product_weight_g::DOUBLE END AS own,
           CASE WHEN product_category_name IS NOT NULL
                THEN median(own) OVER (PARTITION BY product_category_name) END AS of_category,
           median(own) OVER () AS overall
    FROM products
)
SELECT product_id, coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
       coalesce(own, of_category, overall) AS weight_g,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN of_category IS NOT NULL THEN 'category'
            ELSE 'overall' END AS weight_source,
       CASE WHEN product_length_cm > 0 AND product_height_cm > 0 AND product_width_cm > 0
            THEN product_length_cm::DOUBLE * product_height_cm * product_width_cm END AS volume_cm3
FROM weighed LEFT JOIN category_names USING (product_category_name)
