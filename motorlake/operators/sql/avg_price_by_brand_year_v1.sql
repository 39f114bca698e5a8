SELECT brand_name, year, CAST(sign(c) * ((2 * abs(c) + n * 10000) // (2 * n * 10000)) / 100 AS DECIMAL(12,2)) AS price_avg
FROM (
  SELECT b.brand_name, CAST(year(s.sale_date) AS INTEGER) AS year,
         CAST(sum(CAST(CAST(s.price AS DOUBLE) * (1 - s.discount / 100) AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS c,
         count(CAST(s.price AS DOUBLE) * (1 - s.discount / 100)) AS n
  FROM sale_facts s JOIN model_dim m ON s.model_id = m.model_id JOIN brand_dim b ON m.brand_id = b.brand_id
  GROUP BY 1, 2)
ORDER BY brand_name ASC NULLS LAST, year ASC NULLS LAST
