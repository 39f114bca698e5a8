WITH p AS {parsed_staging},
names AS (SELECT * FROM (VALUES ('gasoline_consumption'), ('price'), ('discount'), ('date')) AS t(column_name)),
bad AS (
  SELECT 'gasoline_consumption' AS column_name, id FROM p WHERE bad_consumption
  UNION SELECT 'price', id FROM p WHERE bad_price
  UNION SELECT 'discount', id FROM p WHERE bad_discount
  UNION SELECT 'date', id FROM p WHERE bad_date)
SELECT n.column_name, CAST(count(b.id) AS BIGINT) AS bad_ids
FROM names n LEFT JOIN bad b ON b.column_name = n.column_name
GROUP BY n.column_name
