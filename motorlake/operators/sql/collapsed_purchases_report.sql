WITH {built_tables},
contrib AS (
  SELECT s.sale_id, t.id
  FROM p t
  JOIN models m ON m.brand_name = t.brand_name AND m.model_name = t.model_name
               AND m.gasoline_consumption IS NOT DISTINCT FROM t.gasoline_consumption
  JOIN colors co ON co.color_name = t.color_name
  JOIN customers c ON c.phone = t.phone
  JOIN sales s ON s.model_id = m.model_id AND s.customer_id = c.customer_id AND s.color_id = co.color_id
              AND s.price IS NOT DISTINCT FROM t.price AND s.discount IS NOT DISTINCT FROM t.discount
              AND s.sale_date IS NOT DISTINCT FROM t.sale_date
  WHERE NOT (t.bad_consumption OR t.bad_price OR t.bad_discount OR t.bad_date))
SELECT s.brand_name, s.origin_country, s.model_name, s.gasoline_consumption, s.color_name, s.first_name,
       s.last_name, s.phone, s.price, s.discount, s.sale_date,
       CAST(count(*) AS BIGINT) AS staging_rows, CAST(count(DISTINCT c.id) AS BIGINT) AS distinct_ids
FROM contrib c JOIN sales s USING (sale_id)
GROUP BY s.sale_id, s.brand_name, s.origin_country, s.model_name, s.gasoline_consumption, s.color_name,
         s.first_name, s.last_name, s.phone, s.price, s.discount, s.sale_date
HAVING count(*) > 1
