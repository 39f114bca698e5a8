SELECT 'brands' AS table_name, 'primary_key' AS rule, CAST((SELECT count(*) FROM (SELECT brand_id FROM brand_dim GROUP BY brand_id HAVING brand_id IS NULL OR count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'brands' AS table_name, 'unique_brand_name' AS rule, CAST((SELECT count(*) FROM (SELECT brand_name FROM brand_dim WHERE brand_name IS NOT NULL GROUP BY brand_name HAVING count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'brands' AS table_name, 'not_null_brand_name' AS rule, CAST((SELECT count(*) FROM brand_dim WHERE brand_name IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'brands' AS table_name, 'length_brand_name' AS rule, CAST((SELECT count(*) FROM brand_dim WHERE length(rtrim(brand_name, ' ')) > 30) AS BIGINT) AS violations
UNION ALL
SELECT 'brands' AS table_name, 'length_origin_country' AS rule, CAST((SELECT count(*) FROM brand_dim WHERE length(rtrim(origin_country, ' ')) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'brands' AS table_name, 'chk_brand_name_not_empty' AS rule, CAST((SELECT count(*) FROM brand_dim WHERE trim(brand_name, ' ') = '') AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'primary_key' AS rule, CAST((SELECT count(*) FROM (SELECT model_id FROM model_dim GROUP BY model_id HAVING model_id IS NULL OR count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'unique_brand_id_model_name' AS rule, CAST((SELECT count(*) FROM (SELECT brand_id, model_name FROM model_dim WHERE brand_id IS NOT NULL AND model_name IS NOT NULL GROUP BY brand_id, model_name HAVING count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'not_null_model_name' AS rule, CAST((SELECT count(*) FROM model_dim WHERE model_name IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'not_null_brand_id' AS rule, CAST((SELECT count(*) FROM model_dim WHERE brand_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'foreign_key_brand_id' AS rule, CAST((SELECT count(*) FROM model_dim WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brand_dim WHERE brand_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'length_model_name' AS rule, CAST((SELECT count(*) FROM model_dim WHERE length(rtrim(model_name, ' ')) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'chk_model_name_not_empty' AS rule, CAST((SELECT count(*) FROM model_dim WHERE trim(model_name, ' ') = '') AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'chk_gasoline_positive' AS rule, CAST((SELECT count(*) FROM model_dim WHERE gasoline_consumption <= 0) AS BIGINT) AS violations
UNION ALL
SELECT 'colors' AS table_name, 'primary_key' AS rule, CAST((SELECT count(*) FROM (SELECT color_id FROM color_dim GROUP BY color_id HAVING color_id IS NULL OR count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'colors' AS table_name, 'unique_color_name' AS rule, CAST((SELECT count(*) FROM (SELECT color_name FROM color_dim WHERE color_name IS NOT NULL GROUP BY color_name HAVING count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'colors' AS table_name, 'not_null_color_name' AS rule, CAST((SELECT count(*) FROM color_dim WHERE color_name IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'colors' AS table_name, 'length_color_name' AS rule, CAST((SELECT count(*) FROM color_dim WHERE length(rtrim(color_name, ' ')) > 20) AS BIGINT) AS violations
UNION ALL
SELECT 'colors' AS table_name, 'chk_color_name_trim' AS rule, CAST((SELECT count(*) FROM color_dim WHERE trim(color_name, ' ') <> color_name OR color_name = '') AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'primary_key' AS rule, CAST((SELECT count(*) FROM (SELECT customer_id FROM customer_dim GROUP BY customer_id HAVING customer_id IS NULL OR count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'unique_phone' AS rule, CAST((SELECT count(*) FROM (SELECT phone FROM customer_dim WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'length_first_name' AS rule, CAST((SELECT count(*) FROM customer_dim WHERE length(rtrim(first_name, ' ')) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'length_last_name' AS rule, CAST((SELECT count(*) FROM customer_dim WHERE length(rtrim(last_name, ' ')) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'length_phone' AS rule, CAST((SELECT count(*) FROM customer_dim WHERE length(rtrim(phone, ' ')) > 25) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'chk_name_present' AS rule, CAST((SELECT count(*) FROM customer_dim WHERE first_name IS NULL AND last_name IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'chk_names_not_empty' AS rule, CAST((SELECT count(*) FROM customer_dim WHERE (first_name IS NOT NULL AND trim(first_name, ' ') = '') OR (last_name IS NOT NULL AND trim(last_name, ' ') = '')) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'primary_key' AS rule, CAST((SELECT count(*) FROM (SELECT sale_id FROM sale_facts GROUP BY sale_id HAVING sale_id IS NULL OR count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'foreign_key_model_id' AS rule, CAST((SELECT count(*) FROM sale_facts WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM model_dim WHERE model_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'foreign_key_customer_id' AS rule, CAST((SELECT count(*) FROM sale_facts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dim WHERE customer_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'foreign_key_color_id' AS rule, CAST((SELECT count(*) FROM sale_facts WHERE color_id IS NOT NULL AND color_id NOT IN (SELECT color_id FROM color_dim WHERE color_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'chk_price_positive' AS rule, CAST((SELECT count(*) FROM sale_facts WHERE price <= 0) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'chk_discount_range' AS rule, CAST((SELECT count(*) FROM sale_facts WHERE discount < 0 OR discount > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'chk_sale_date_not_future' AS rule, CAST((SELECT count(*) FROM sale_facts WHERE sale_date > DATE '2025-12-31') AS BIGINT) AS violations
