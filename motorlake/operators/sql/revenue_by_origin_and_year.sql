SELECT brand_origin, year, sales, revenue,
       CAST(sign(d) * ((2 * abs(d) + nd * 10000) // (2 * nd * 10000)) / 100 AS DECIMAL(7,2)) AS avg_discount
FROM (
  SELECT b.origin_country AS brand_origin, CAST(year(s.sale_date) AS INTEGER) AS year,
         CAST(count(*) AS BIGINT) AS sales, CAST(sum(s.price) AS DECIMAL(20,2)) AS revenue,
         CAST(sum(CAST(s.discount AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS d, count(s.discount) AS nd
  FROM sale_facts s JOIN model_dim m ON s.model_id = m.model_id JOIN brand_dim b ON m.brand_id = b.brand_id
  GROUP BY 1, 2)
ORDER BY brand_origin ASC NULLS LAST, year ASC NULLS LAST
