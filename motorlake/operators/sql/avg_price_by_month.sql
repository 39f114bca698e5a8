SELECT month, year, CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100 AS DECIMAL(10,2)) AS price_avg
FROM (
  SELECT CAST(month(sale_date) AS INTEGER) AS month, CAST(year(sale_date) AS INTEGER) AS year,
         CAST(sum(price) * 100 AS HUGEINT) AS c, count(price) AS n
  FROM sale_facts WHERE year(sale_date) = 2022 GROUP BY 1, 2)
ORDER BY year, month
