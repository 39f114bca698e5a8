SELECT DISTINCT * FROM staging_sales
WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM staging_sales) GROUP BY id HAVING count(*) = 1)
