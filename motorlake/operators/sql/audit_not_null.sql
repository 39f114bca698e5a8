SELECT DISTINCT * FROM (
  SELECT 'brand_dim' AS table_name, 'brand_name' AS column_name, brand_id AS row_id FROM brand_dim WHERE brand_name IS NULL
  UNION ALL SELECT 'model_dim', 'model_name', model_id FROM model_dim WHERE model_name IS NULL
  UNION ALL SELECT 'model_dim', 'brand_id', model_id FROM model_dim WHERE brand_id IS NULL
  UNION ALL SELECT 'color_dim', 'color_name', color_id FROM color_dim WHERE color_name IS NULL)
