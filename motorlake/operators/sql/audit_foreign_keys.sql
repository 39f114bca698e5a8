SELECT DISTINCT * FROM (
  SELECT 'model_dim' AS table_name, 'brand_id' AS column_name, model_id AS row_id, brand_id AS missing_key
  FROM model_dim WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brand_dim WHERE brand_id IS NOT NULL)
  UNION ALL SELECT 'sale_facts', 'model_id', sale_id, model_id FROM sale_facts
  WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM model_dim WHERE model_id IS NOT NULL)
  UNION ALL SELECT 'sale_facts', 'customer_id', sale_id, customer_id FROM sale_facts
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dim WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'sale_facts', 'color_id', sale_id, color_id FROM sale_facts
  WHERE color_id IS NOT NULL AND color_id NOT IN (SELECT color_id FROM color_dim WHERE color_id IS NOT NULL))
