WITH p AS {parsed_staging_raw},
r AS (
  SELECT id, 'bad_consumption' AS reason FROM p WHERE bad_consumption
  UNION ALL SELECT id, 'bad_price' FROM p WHERE bad_price
  UNION ALL SELECT id, 'bad_discount' FROM p WHERE bad_discount
  UNION ALL SELECT id, 'bad_date' FROM p WHERE bad_date
  UNION ALL SELECT id, 'repeated_id' FROM staging_sales GROUP BY id HAVING count(*) >= 2
  UNION ALL SELECT id, 'brand_blank' FROM p WHERE brand_name = ''
  UNION ALL SELECT id, 'consumption_not_positive' FROM p WHERE gasoline_consumption <= 0
  UNION ALL SELECT id, 'name_missing' FROM p WHERE raw_person_name IS NULL
  UNION ALL SELECT id, 'name_blank' FROM p
    WHERE raw_person_name IS NOT NULL AND (trim(first_name, ' ') = '' OR trim(last_name, ' ') = '')
  UNION ALL SELECT id, 'price_not_positive' FROM p WHERE price <= 0
  UNION ALL SELECT id, 'discount_out_of_range' FROM p WHERE discount < 0 OR discount > 100
  UNION ALL SELECT id, 'future_date' FROM p WHERE sale_date > DATE '2025-12-31'
  UNION ALL SELECT id, 'too_long' FROM p
    WHERE length(rtrim(brand_name, ' ')) > 30 OR length(rtrim(brand_origin, ' ')) > 50
       OR length(rtrim(model_name, ' ')) > 50 OR length(rtrim(color_name, ' ')) > 20
       OR length(rtrim(first_name, ' ')) > 50 OR length(rtrim(last_name, ' ')) > 50
       OR length(rtrim(phone, ' ')) > 25)
SELECT DISTINCT id, reason FROM r
