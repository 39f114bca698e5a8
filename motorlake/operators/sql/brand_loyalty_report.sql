WITH purchases AS (
  SELECT s.customer_id, s.sale_date, min(s.sale_id) AS sale_id, b.brand_name
  FROM sale_facts s JOIN customer_dim c USING (customer_id)
  JOIN model_dim m ON m.model_id = s.model_id JOIN brand_dim b ON b.brand_id = m.brand_id
  WHERE s.sale_date IS NOT NULL
  GROUP BY s.customer_id, s.model_id, s.color_id, s.price, s.discount, s.sale_date, b.brand_name
), steps AS (
  SELECT brand_name AS from_brand, lead(brand_name) OVER w AS to_brand, lead(sale_id) OVER w AS next_id
  FROM purchases WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date, sale_id)
), pairs AS (
  SELECT from_brand, to_brand, count(*) AS purchases FROM steps WHERE next_id IS NOT NULL GROUP BY ALL
)
SELECT from_brand, to_brand, purchases,
  CAST((20000 * purchases + total) // (2 * total) / 100 AS DECIMAL(5, 2)) AS share_pct
FROM (SELECT *, sum(purchases) OVER (PARTITION BY from_brand) AS total FROM pairs)
