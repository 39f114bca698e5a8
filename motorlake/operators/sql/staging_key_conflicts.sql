WITH p AS {parsed_staging}
SELECT 'brand' AS kind, brand_name AS key_value,
       CAST(count(DISTINCT brand_origin) + max(CASE WHEN brand_origin IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS variants
FROM p WHERE brand_name IS NOT NULL AND brand_name <> 'null'
GROUP BY brand_name HAVING count(DISTINCT brand_origin) + max(CASE WHEN brand_origin IS NULL THEN 1 ELSE 0 END) >= 2
UNION ALL
SELECT 'model', brand_name || '|' || model_name,
       count(DISTINCT gasoline_consumption) + max(CASE WHEN gasoline_consumption IS NULL THEN 1 ELSE 0 END)
FROM p WHERE brand_name IS NOT NULL AND brand_name <> 'null' AND model_name IS NOT NULL AND model_name <> ''
         AND NOT bad_consumption
GROUP BY brand_name, model_name
HAVING count(DISTINCT gasoline_consumption) + max(CASE WHEN gasoline_consumption IS NULL THEN 1 ELSE 0 END) >= 2
UNION ALL
SELECT 'phone', phone, count(DISTINCT coalesce(first_name, 'null') || ' ' || coalesce(last_name, 'null'))
FROM p WHERE phone IS NOT NULL
GROUP BY phone HAVING count(DISTINCT coalesce(first_name, 'null') || ' ' || coalesce(last_name, 'null')) >= 2
