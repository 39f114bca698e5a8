WITH p AS {parsed_staging},
r AS (
  SELECT id, CASE
      WHEN brand_name IS NULL OR brand_name = 'null' THEN 1
      WHEN model_name IS NULL OR model_name = '' THEN 2
      WHEN bad_consumption THEN 3
      WHEN color_name IS NULL OR color_name = '' THEN 4
      WHEN phone IS NULL THEN 5
      WHEN bad_price OR bad_discount OR bad_date THEN 6 END AS place
  FROM p)
SELECT id, ['no_brand', 'no_model', 'bad_consumption', 'no_color', 'no_phone', 'bad_value'][min(place)] AS reason
FROM r GROUP BY id HAVING count(*) = count(place)
