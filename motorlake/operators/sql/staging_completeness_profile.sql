SELECT 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(id IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_texts,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_values FROM staging_sales
UNION ALL
SELECT 'auto' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(auto IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(trim(auto, ' ') = '') AS BIGINT) AS blanks, CAST(count_if(lower(trim(auto, ' ')) = 'null') AS BIGINT) AS null_texts,
       CAST(count(DISTINCT auto) AS BIGINT) AS distinct_values FROM staging_sales
UNION ALL
SELECT 'gasoline_consumption' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(gasoline_consumption IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(trim(gasoline_consumption, ' ') = '') AS BIGINT) AS blanks, CAST(count_if(lower(trim(gasoline_consumption, ' ')) = 'null') AS BIGINT) AS null_texts,
       CAST(count(DISTINCT gasoline_consumption) AS BIGINT) AS distinct_values FROM staging_sales
UNION ALL
SELECT 'price' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(price IS NULL) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_texts,
       CAST(count(DISTINCT price) AS BIGINT) AS distinct_values FROM staging_sales
UNION ALL
SELECT 'date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(date IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(trim(date, ' ') = '') AS BIGINT) AS blanks, CAST(count_if(lower(trim(date, ' ')) = 'null') AS BIGINT) AS null_texts,
       CAST(count(DISTINCT date) AS BIGINT) AS distinct_values FROM staging_sales
UNION ALL
SELECT 'person_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(person_name IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(trim(person_name, ' ') = '') AS BIGINT) AS blanks, CAST(count_if(lower(trim(person_name, ' ')) = 'null') AS BIGINT) AS null_texts,
       CAST(count(DISTINCT person_name) AS BIGINT) AS distinct_values FROM staging_sales
UNION ALL
SELECT 'phone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(phone IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(trim(phone, ' ') = '') AS BIGINT) AS blanks, CAST(count_if(lower(trim(phone, ' ')) = 'null') AS BIGINT) AS null_texts,
       CAST(count(DISTINCT phone) AS BIGINT) AS distinct_values FROM staging_sales
UNION ALL
SELECT 'discount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(discount IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(trim(discount, ' ') = '') AS BIGINT) AS blanks, CAST(count_if(lower(trim(discount, ' ')) = 'null') AS BIGINT) AS null_texts,
       CAST(count(DISTINCT discount) AS BIGINT) AS distinct_values FROM staging_sales
UNION ALL
SELECT 'brand_origin' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(brand_origin IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(trim(brand_origin, ' ') = '') AS BIGINT) AS blanks, CAST(count_if(lower(trim(brand_origin, ' ')) = 'null') AS BIGINT) AS null_texts,
       CAST(count(DISTINCT brand_origin) AS BIGINT) AS distinct_values FROM staging_sales
