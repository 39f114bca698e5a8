-- New customer ids are open.
WITH p AS {parsed_staging},
fresh AS (
  SELECT DISTINCT first_name, last_name, phone FROM p
  WHERE phone IS NOT NULL AND phone NOT IN (SELECT phone FROM customer_dim WHERE phone IS NOT NULL))
SELECT first_name, last_name, phone, FALSE AS is_new FROM customer_dim
UNION ALL
SELECT first_name, last_name, phone, TRUE FROM fresh
