WITH {built_tables}
SELECT CAST(count(*) AS BIGINT) AS persons_from_usa_count FROM customers WHERE starts_with(phone, '+1')
