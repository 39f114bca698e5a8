SELECT CAST(count(*) AS BIGINT) AS persons_from_usa_count FROM customer_dim WHERE starts_with(phone, '+1')
