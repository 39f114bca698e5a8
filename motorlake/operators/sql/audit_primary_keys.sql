SELECT 'staging_sales' AS table_name, CAST(id AS BIGINT) AS key_value, count(*) AS rows
FROM staging_sales GROUP BY id HAVING id IS NULL OR count(*) >= 2
UNION ALL SELECT 'brand_dim', brand_id, count(*) FROM brand_dim GROUP BY brand_id HAVING brand_id IS NULL OR count(*) >= 2
UNION ALL SELECT 'model_dim', model_id, count(*) FROM model_dim GROUP BY model_id HAVING model_id IS NULL OR count(*) >= 2
UNION ALL SELECT 'color_dim', color_id, count(*) FROM color_dim GROUP BY color_id HAVING color_id IS NULL OR count(*) >= 2
UNION ALL SELECT 'customer_dim', customer_id, count(*) FROM customer_dim GROUP BY customer_id HAVING customer_id IS NULL OR count(*) >= 2
UNION ALL SELECT 'sale_facts', sale_id, count(*) FROM sale_facts GROUP BY sale_id HAVING sale_id IS NULL OR count(*) >= 2
