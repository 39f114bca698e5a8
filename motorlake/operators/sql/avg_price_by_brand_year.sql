SELECT brand_name, year, CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100 AS DECIMAL(10,2)) AS price_avg
FROM (
  SELECT b.brand_name, CAST(year(s.sale_date) AS INTEGER) AS year,
         CAST(sum(s.price) * 100 AS HUGEINT) AS c, count(s.price) AS n
  FROM sale_facts s JOIN model_dim m ON s.model_id = m.model_id JOIN brand_dim b ON m.brand_id = b.brand_id
  GROUP BY 1, 2)
ORDER BY brand_name ASC NULLS LAST, year ASC NULLS LAST
