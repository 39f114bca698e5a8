SELECT 'brand_dim' AS table_name, brand_name AS key_value, count(*) AS rows
FROM brand_dim WHERE brand_name IS NOT NULL GROUP BY brand_name HAVING count(*) >= 2
UNION ALL SELECT 'color_dim', color_name, count(*) FROM color_dim WHERE color_name IS NOT NULL GROUP BY color_name HAVING count(*) >= 2
UNION ALL SELECT 'customer_dim', phone, count(*) FROM customer_dim WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) >= 2
UNION ALL SELECT 'model_dim', CAST(brand_id AS VARCHAR) || '|' || model_name, count(*) FROM model_dim
  WHERE brand_id IS NOT NULL AND model_name IS NOT NULL GROUP BY brand_id, model_name HAVING count(*) >= 2
