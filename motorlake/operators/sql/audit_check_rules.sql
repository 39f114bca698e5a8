SELECT DISTINCT * FROM (
  SELECT 'brand_dim' AS table_name, 'chk_brand_name_not_empty' AS rule, brand_id AS row_id FROM brand_dim WHERE trim(brand_name, ' ') = ''
  UNION ALL SELECT 'model_dim', 'chk_model_name_not_empty', model_id FROM model_dim WHERE trim(model_name, ' ') = ''
  UNION ALL SELECT 'model_dim', 'chk_gasoline_positive', model_id FROM model_dim WHERE gasoline_consumption <= 0
  UNION ALL SELECT 'color_dim', 'chk_color_name_trim', color_id FROM color_dim WHERE trim(color_name, ' ') <> color_name OR color_name = ''
  UNION ALL SELECT 'customer_dim', 'chk_name_present', customer_id FROM customer_dim WHERE first_name IS NULL AND last_name IS NULL
  UNION ALL SELECT 'customer_dim', 'chk_names_not_empty', customer_id FROM customer_dim
    WHERE (first_name IS NOT NULL AND trim(first_name, ' ') = '') OR (last_name IS NOT NULL AND trim(last_name, ' ') = '')
  UNION ALL SELECT 'sale_facts', 'chk_price_positive', sale_id FROM sale_facts WHERE price <= 0
  UNION ALL SELECT 'sale_facts', 'chk_discount_range', sale_id FROM sale_facts WHERE discount < 0 OR discount > 100
  UNION ALL SELECT 'sale_facts', 'chk_sale_date_not_future', sale_id FROM sale_facts WHERE sale_date > DATE '2025-12-31')
