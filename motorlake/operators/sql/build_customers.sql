WITH {built_tables}
SELECT customer_id, first_name, last_name, phone FROM customers
