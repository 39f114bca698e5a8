SELECT month, year, CAST(sign(c) * ((2 * abs(c) + n * 10000) // (2 * n * 10000)) / 100 AS DECIMAL(12,2)) AS price_avg
FROM (
  SELECT CAST(month(sale_date) AS INTEGER) AS month, CAST(year(sale_date) AS INTEGER) AS year,
         CAST(sum(CAST(CAST(price AS DOUBLE) * (1 - discount / 100) AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS c,
         count(CAST(price AS DOUBLE) * (1 - discount / 100)) AS n
  FROM sale_facts WHERE year(sale_date) = 2022 GROUP BY 1, 2)
ORDER BY year, month
