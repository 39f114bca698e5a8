WITH {built_tables},
p_raw AS {parsed_staging_raw},
flagged AS (
  SELECT *,
    (brand_name IS NOT NULL AND brand_name <> 'null' AND model_name IS NOT NULL AND model_name <> '') AS model_reach,
    (brand_name IS NOT NULL AND brand_name <> 'null' AND model_name IS NOT NULL AND model_name <> ''
     AND NOT bad_consumption AND color_name IS NOT NULL AND color_name <> '' AND phone IS NOT NULL) AS sale_reach
  FROM p_raw),
casts AS (
  SELECT id, column_name, bool_or(reaches_load) AS reaches_load FROM (
    SELECT id, 'gasoline_consumption' AS column_name, model_reach AS reaches_load FROM flagged WHERE bad_consumption
    UNION ALL SELECT id, 'price', sale_reach FROM flagged WHERE bad_price
    UNION ALL SELECT id, 'discount', sale_reach FROM flagged WHERE bad_discount
    UNION ALL SELECT id, 'date', sale_reach FROM flagged WHERE bad_date)
  GROUP BY id, column_name)
SELECT 'brands' AS table_name, 'primary_key' AS rule, CAST((SELECT count(*) FROM (SELECT brand_id FROM brands GROUP BY brand_id HAVING brand_id IS NULL OR count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'brands' AS table_name, 'unique_brand_name' AS rule, CAST((SELECT count(*) FROM (SELECT brand_name FROM brands WHERE brand_name IS NOT NULL GROUP BY brand_name HAVING count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'brands' AS table_name, 'not_null_brand_name' AS rule, CAST((SELECT count(*) FROM brands WHERE brand_name IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'brands' AS table_name, 'length_brand_name' AS rule, CAST((SELECT count(*) FROM brands WHERE length(rtrim(brand_name, ' ')) > 30) AS BIGINT) AS violations
UNION ALL
SELECT 'brands' AS table_name, 'length_origin_country' AS rule, CAST((SELECT count(*) FROM brands WHERE length(rtrim(origin_country, ' ')) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'brands' AS table_name, 'chk_brand_name_not_empty' AS rule, CAST((SELECT count(*) FROM brands WHERE trim(brand_name, ' ') = '') AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'primary_key' AS rule, CAST((SELECT count(*) FROM (SELECT model_id FROM models GROUP BY model_id HAVING model_id IS NULL OR count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'unique_brand_id_model_name' AS rule, CAST((SELECT count(*) FROM (SELECT brand_id, model_name FROM models WHERE brand_id IS NOT NULL AND model_name IS NOT NULL GROUP BY brand_id, model_name HAVING count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'not_null_model_name' AS rule, CAST((SELECT count(*) FROM models WHERE model_name IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'not_null_brand_id' AS rule, CAST((SELECT count(*) FROM models WHERE brand_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'foreign_key_brand_id' AS rule, CAST((SELECT count(*) FROM models WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'length_model_name' AS rule, CAST((SELECT count(*) FROM models WHERE length(rtrim(model_name, ' ')) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'chk_model_name_not_empty' AS rule, CAST((SELECT count(*) FROM models WHERE trim(model_name, ' ') = '') AS BIGINT) AS violations
UNION ALL
SELECT 'models' AS table_name, 'chk_gasoline_positive' AS rule, CAST((SELECT count(*) FROM models WHERE gasoline_consumption <= 0) AS BIGINT) AS violations
UNION ALL
SELECT 'colors' AS table_name, 'primary_key' AS rule, CAST((SELECT count(*) FROM (SELECT color_id FROM colors GROUP BY color_id HAVING color_id IS NULL OR count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'colors' AS table_name, 'unique_color_name' AS rule, CAST((SELECT count(*) FROM (SELECT color_name FROM colors WHERE color_name IS NOT NULL GROUP BY color_name HAVING count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'colors' AS table_name, 'not_null_color_name' AS rule, CAST((SELECT count(*) FROM colors WHERE color_name IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'colors' AS table_name, 'length_color_name' AS rule, CAST((SELECT count(*) FROM colors WHERE length(rtrim(color_name, ' ')) > 20) AS BIGINT) AS violations
UNION ALL
SELECT 'colors' AS table_name, 'chk_color_name_trim' AS rule, CAST((SELECT count(*) FROM colors WHERE trim(color_name, ' ') <> color_name OR color_name = '') AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'primary_key' AS rule, CAST((SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'unique_phone' AS rule, CAST((SELECT count(*) FROM (SELECT phone FROM customers WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'length_first_name' AS rule, CAST((SELECT count(*) FROM customers WHERE length(rtrim(first_name, ' ')) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'length_last_name' AS rule, CAST((SELECT count(*) FROM customers WHERE length(rtrim(last_name, ' ')) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'length_phone' AS rule, CAST((SELECT count(*) FROM customers WHERE length(rtrim(phone, ' ')) > 25) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'chk_name_present' AS rule, CAST((SELECT count(*) FROM customers WHERE first_name IS NULL AND last_name IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'chk_names_not_empty' AS rule, CAST((SELECT count(*) FROM customers WHERE (first_name IS NOT NULL AND trim(first_name, ' ') = '') OR (last_name IS NOT NULL AND trim(last_name, ' ') = '')) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'primary_key' AS rule, CAST((SELECT count(*) FROM (SELECT sale_id FROM sales GROUP BY sale_id HAVING sale_id IS NULL OR count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'foreign_key_model_id' AS rule, CAST((SELECT count(*) FROM sales WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM models WHERE model_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'foreign_key_customer_id' AS rule, CAST((SELECT count(*) FROM sales WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'foreign_key_color_id' AS rule, CAST((SELECT count(*) FROM sales WHERE color_id IS NOT NULL AND color_id NOT IN (SELECT color_id FROM colors WHERE color_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'chk_price_positive' AS rule, CAST((SELECT count(*) FROM sales WHERE price <= 0) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'chk_discount_range' AS rule, CAST((SELECT count(*) FROM sales WHERE discount < 0 OR discount > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'sales' AS table_name, 'chk_sale_date_not_future' AS rule, CAST((SELECT count(*) FROM sales WHERE sale_date > DATE '2025-12-31') AS BIGINT) AS violations
UNION ALL
SELECT 'raw_sales' AS table_name, 'primary_key' AS rule, CAST((SELECT count(*) FROM (SELECT id FROM staging_sales GROUP BY id HAVING id IS NULL OR count(*) >= 2)) AS BIGINT) AS violations
UNION ALL
SELECT 'raw_sales' AS table_name, 'cast_gasoline_consumption' AS rule, CAST((SELECT count(*) FROM casts WHERE column_name = 'gasoline_consumption' AND reaches_load) AS BIGINT) AS violations
UNION ALL
SELECT 'raw_sales' AS table_name, 'cast_price' AS rule, CAST((SELECT count(*) FROM casts WHERE column_name = 'price' AND reaches_load) AS BIGINT) AS violations
UNION ALL
SELECT 'raw_sales' AS table_name, 'cast_discount' AS rule, CAST((SELECT count(*) FROM casts WHERE column_name = 'discount' AND reaches_load) AS BIGINT) AS violations
UNION ALL
SELECT 'raw_sales' AS table_name, 'cast_date' AS rule, CAST((SELECT count(*) FROM casts WHERE column_name = 'date' AND reaches_load) AS BIGINT) AS violations
