WITH p AS {parsed_staging_raw},
flagged AS (
  SELECT *,
    (brand_name IS NOT NULL AND brand_name <> 'null' AND model_name IS NOT NULL AND model_name <> '') AS model_reach,
    (brand_name IS NOT NULL AND brand_name <> 'null' AND model_name IS NOT NULL AND model_name <> ''
     AND NOT bad_consumption AND color_name IS NOT NULL AND color_name <> '' AND phone IS NOT NULL) AS sale_reach
  FROM p),
bad AS (
  SELECT id, 'gasoline_consumption' AS column_name, raw_consumption AS value, model_reach AS reaches_load FROM flagged WHERE bad_consumption
  UNION ALL SELECT id, 'price', regexp_replace(CAST(raw_price AS VARCHAR), '\.0$', ''), sale_reach FROM flagged WHERE bad_price
  UNION ALL SELECT id, 'discount', raw_discount, sale_reach FROM flagged WHERE bad_discount
  UNION ALL SELECT id, 'date', raw_date, sale_reach FROM flagged WHERE bad_date)
SELECT id, column_name, min(value) AS value, bool_or(reaches_load) AS reaches_load
FROM bad GROUP BY id, column_name
