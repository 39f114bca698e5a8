WITH {built_tables}
SELECT 'brands' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM brands
UNION ALL SELECT 'models', count(*) FROM models
UNION ALL SELECT 'colors', count(*) FROM colors
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'sales', count(*) FROM sales
