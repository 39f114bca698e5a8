-- Staging rows split and typed (DuckDB dialect).
-- trim(x, ' ') strips spaces only; numbers must match the strict number form.
SELECT
  id,
  brand_name,
  trim(substring(split_part(auto, ',', 1), length(brand_name) + 2), ' ') AS model_name,
  trim(split_part(auto, ', ', 2), ' ') AS color_name,
  CASE WHEN cons_missing OR NOT cons_ok THEN NULL ELSE TRY_CAST(trim(gasoline_consumption, ' ') AS DOUBLE) END AS gasoline_consumption,
  split_part(trim(person_name, ' '), ' ', 1) AS first_name,
  trim(substring(trim(person_name, ' '), length(split_part(trim(person_name, ' '), ' ', 1)) + 2), ' ') AS last_name,
  CASE WHEN trim(phone, ' ') IN ('', 'null') THEN NULL ELSE trim(phone, ' ') END AS phone,
  CASE WHEN price_ok THEN CAST(cents AS DECIMAL(10, 2)) END AS price,
  CASE WHEN disc_missing THEN 0.0 WHEN disc_ok THEN TRY_CAST(trim(discount, ' ') AS DOUBLE) END AS discount,
  sale_date,
  brand_origin,
  (NOT cons_missing AND NOT cons_ok) AS bad_consumption,
  (price IS NOT NULL AND NOT price_ok) AS bad_price,
  (NOT disc_missing AND NOT disc_ok) AS bad_discount,
  (date IS NOT NULL AND sale_date IS NULL) AS bad_date
  -- raw columns
FROM (
  SELECT *,
    COALESCE(cents IS NOT NULL AND abs(cents) < 100000000, FALSE) AS price_ok
  FROM (
    SELECT s.*,
      s.gasoline_consumption AS raw_consumption, s.price AS raw_price, s.discount AS raw_discount,
      s.date AS raw_date, s.person_name AS raw_person_name, s.auto AS raw_auto, s.phone AS raw_phone,
      trim(split_part(auto, ' ', 1), ' ') AS brand_name,
      (gasoline_consumption IS NULL OR lower(trim(gasoline_consumption, ' ')) IN ('', 'null')) AS cons_missing,
      COALESCE(regexp_full_match(trim(gasoline_consumption, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(trim(gasoline_consumption, ' ') AS DOUBLE)), FALSE) AS cons_ok,
      (discount IS NULL OR trim(discount, ' ') = '') AS disc_missing,
      COALESCE(regexp_full_match(trim(discount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(trim(discount, ' ') AS DOUBLE)), FALSE) AS disc_ok,
      CASE WHEN isfinite(price) AND abs(price) < 1e20
           THEN round(TRY_CAST(printf('%.14e', price) AS DECIMAL(38, 18)), 2) END AS cents,
      CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           THEN TRY_CAST(printf('%s-%02d-%02d', split_part(date, '-', 1),
                                CAST(split_part(date, '-', 2) AS INTEGER),
                                CAST(split_part(date, '-', 3) AS INTEGER)) AS DATE) END AS sale_date
    FROM staging_sales s
  )
)
