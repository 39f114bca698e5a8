SELECT DISTINCT table_name, column_name, row_id, CAST(len AS INTEGER) AS length FROM (
  SELECT 'brand_dim' AS table_name, 'brand_name' AS column_name, brand_id AS row_id, length(rtrim(brand_name, ' ')) AS len, 30 AS lim FROM brand_dim
  UNION ALL SELECT 'brand_dim', 'origin_country', brand_id, length(rtrim(origin_country, ' ')), 50 FROM brand_dim
  UNION ALL SELECT 'model_dim', 'model_name', model_id, length(rtrim(model_name, ' ')), 50 FROM model_dim
  UNION ALL SELECT 'color_dim', 'color_name', color_id, length(rtrim(color_name, ' ')), 20 FROM color_dim
  UNION ALL SELECT 'customer_dim', 'first_name', customer_id, length(rtrim(first_name, ' ')), 50 FROM customer_dim
  UNION ALL SELECT 'customer_dim', 'last_name', customer_id, length(rtrim(last_name, ' ')), 50 FROM customer_dim
  UNION ALL SELECT 'customer_dim', 'phone', customer_id, length(rtrim(phone, ' ')), 25 FROM customer_dim)
WHERE len > lim
