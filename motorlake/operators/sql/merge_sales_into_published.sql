-- New sale ids are open.
WITH p AS {parsed_staging},
fresh_customers AS (
  SELECT DISTINCT first_name, last_name, phone FROM p
  WHERE phone IS NOT NULL AND phone NOT IN (SELECT phone FROM customer_dim WHERE phone IS NOT NULL)),
customers AS (
  SELECT customer_id, phone FROM customer_dim
  UNION ALL
  SELECT (SELECT coalesce(max(customer_id), 0) FROM customer_dim)
         + row_number() OVER (ORDER BY phone ASC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST), phone
  FROM fresh_customers),
ub AS (SELECT brand_name, min(brand_id) AS brand_id FROM brand_dim WHERE brand_name IS NOT NULL GROUP BY brand_name HAVING count(*) = 1),
um AS (SELECT brand_id, model_name, gasoline_consumption, min(model_id) AS model_id FROM model_dim
       WHERE model_name IS NOT NULL AND brand_id IS NOT NULL
       GROUP BY brand_id, model_name, gasoline_consumption HAVING count(*) = 1),
uc AS (SELECT color_name, min(color_id) AS color_id FROM color_dim WHERE color_name IS NOT NULL GROUP BY color_name HAVING count(*) = 1),
ucu AS (SELECT phone FROM customers WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) = 1),
resolved AS (
  SELECT DISTINCT um.model_id, uc.color_id, t.phone, t.price, t.discount, t.sale_date
  FROM p t
  JOIN ub ON ub.brand_name = t.brand_name
  JOIN um ON um.brand_id = ub.brand_id AND um.model_name = t.model_name
         AND um.gasoline_consumption IS NOT DISTINCT FROM t.gasoline_consumption
  JOIN uc ON uc.color_name = t.color_name
  JOIN ucu ON ucu.phone = t.phone
  WHERE NOT (t.bad_consumption OR t.bad_price OR t.bad_discount OR t.bad_date)),
existing AS (
  SELECT s.model_id, s.color_id, c.phone, s.price, s.discount, s.sale_date
  FROM sale_facts s JOIN customers c ON c.customer_id = s.customer_id)
SELECT model_id, color_id, phone, price, discount, sale_date
FROM resolved r
WHERE NOT EXISTS (
  SELECT 1 FROM existing e
  WHERE e.model_id IS NOT DISTINCT FROM r.model_id AND e.color_id IS NOT DISTINCT FROM r.color_id
    AND e.phone IS NOT DISTINCT FROM r.phone AND e.price IS NOT DISTINCT FROM r.price
    AND e.discount IS NOT DISTINCT FROM r.discount AND e.sale_date IS NOT DISTINCT FROM r.sale_date)
